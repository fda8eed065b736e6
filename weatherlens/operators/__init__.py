"""Analytics and payload parsing as functions over DataFrames.

stats     max/min/sample stddev per city name or country and period
extremes  per-bucket extremes and the cities holding them
rain      rainy-reading counts
readings  city lookups, distincts, first reading, period counts
quality   duplicate, conflicting, orphan and implausible readings
payloads  landed responses to readings or cities, with reject reasons
joins     counted broadcasts, salted joins and id push-down
"""
