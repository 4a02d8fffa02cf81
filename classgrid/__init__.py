"""Class-schedule and room-usage analytics on Spark.

Raw registrar exports go in; cleaned sections, room and time-slot usage,
hall utilization and class-size distributions come out, each as a Spark
DataFrame built from built-in expressions.
"""

__version__ = "0.1.0"
