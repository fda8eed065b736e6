"""Where data comes from and goes to.

tables    schemas, readers, idempotent appenders, fresh city ids
fetch     one service request per row, fanned out over the cluster
snapshot  timestamped copies with retention, and restores
jdbc      partitioned JDBC reads and appends
fs        small file-system helpers through Hadoop
"""
