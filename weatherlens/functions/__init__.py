"""Column expressions.

periods  named calendar periods as pushed-down time ranges
timefns  zone-free hour/day/week buckets and epoch conversion
text     the rain predicate
urls     request URLs without access keys
draws    seeded, partition-independent uniform draws
"""
