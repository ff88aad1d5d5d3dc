"""Payment, fraud, revenue, lending and engagement analytics as Spark jobs.

The library turns the declared wallet, payment and loan tables into the
reports a payments team runs: velocity and travel fraud checks, customer
lifetime value, loan default risk, engagement and cross-border corridors,
plus the loading, integrity, layout and streaming jobs around them.
"""

__version__ = "0.1.0"
