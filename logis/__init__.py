"""logis: housing-price and mortgage-rate analytics on Spark.

Landed sale-register lines, commune payloads, broker rate pages and bond-yield
payloads become commune price statistics, a monthly rate table, spreads over
the bond yield and six-month rate forecasts, all as DataFrame operators.
"""
