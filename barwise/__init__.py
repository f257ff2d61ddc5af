"""barwise: market time-series analytics on Spark.

Daily price bars for any number of symbols flow through composable
DataFrame -> DataFrame operators:

    raw vendor downloads -> clean bars -> indicators -> market regimes
    -> buy/hold/sell labels and classifiers -> positions and costs
    -> equity curves -> risk and performance reports

Every series is keyed by ``(symbol, date)``; offsets and rolling windows
count bars (rows), never calendar days.
"""

__version__ = "0.1.0"
