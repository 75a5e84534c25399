"""Monitoring metrics covered by the assessment."""

CPU = "CPUUtilization"
LOAD = "DBLoadRelativeToNumVCPUs"
CONNECTIONS = "DatabaseConnections"
FREE_MEMORY = "FreeableMemory"
FREE_STORAGE = "FreeStorageSpace_Minimum"
READ_LATENCY = "ReadLatency"
WRITE_LATENCY = "WriteLatency"
READ_IOPS = "ReadIOPS"
WRITE_IOPS = "WriteIOPS"
CAPACITY = "ServerlessDatabaseCapacity"
ACU = "ACUUtilization"
TOTAL_IOPS = "TotalIOPS"

# Maps each source metric to its column in the wide-format time series.
SOURCE_METRIC_COLUMNS = {
    CPU: "cpu_utilization",
    LOAD: "db_load_relative_to_num_vcpus",
    CONNECTIONS: "database_connections",
    FREE_MEMORY: "freeable_memory",
    FREE_STORAGE: "free_storage_space_minimum",
    READ_LATENCY: "read_latency",
    WRITE_LATENCY: "write_latency",
    READ_IOPS: "read_iops",
    WRITE_IOPS: "write_iops",
    CAPACITY: "serverless_database_capacity",
    ACU: "acu_utilization",
}
WIDE_COLUMNS = {**SOURCE_METRIC_COLUMNS, TOTAL_IOPS: "total_iops"}
SERVERLESS_ONLY_METRICS = (CAPACITY, ACU)

# Metrics that describe an instance's workload regardless of its size.
WORKLOAD_METRICS = (CPU, LOAD, CONNECTIONS, READ_LATENCY, WRITE_LATENCY)

GIB = 2**30
