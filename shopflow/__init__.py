"""shopflow: retail event analytics on Spark.

Shop events flow from a source feed into a bronze zone of JSON lines, are
cleaned into a typed silver table, and are refined into two gold tables:
daily product sales (for demand forecasting) and user-item interactions (for
similar-item recommendations). An inventory table keeps one row per product
with stock and the latest 7-day demand forecast, and recommendation requests
are answered with the inventory details of each product's nearest neighbours.

Everything is a DataFrame-in, DataFrame-out function so that Catalyst can
plan, prune and push down across steps; paths, clocks and models are always
arguments.
"""

__version__ = "0.1.0"
