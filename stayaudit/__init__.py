"""stayaudit: a Spark-native audit of hotel bookings and hotel-and-weather records.

The library measures the days between consecutive check-ins at each hotel,
splits bookings into valid and invalid sets by that gap, decodes the
hotel-and-weather JSON feed, joins the two into reports, exports the valid
bookings by check-in year, and publishes text files to the feed's topic.

Every transform is a DataFrame in, DataFrame out function built from Spark's
own expressions; I/O lives in ``stayaudit.sources`` and the batch entry points
taking ``(spark, inputs_dir)`` live in ``stayaudit.queries``.
"""

__version__ = "0.1.0"
