"""marketlake: a Spark-native engine for landed stock-market data.

It builds a star schema of quotes, monthly returns, company tables and index
returns from landed provider payloads, keeps it current with a change-aware
upsert (in batch or as a stream), and runs analytical reports over it.
"""

__version__ = "0.1.0"
