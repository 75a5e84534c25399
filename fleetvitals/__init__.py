"""Weekly health assessment of a fleet of managed MySQL databases, built on Spark.

A *run* is one instance in one week. Every table includes the key ``(instance, week)``, so a single job assesses the
whole fleet. Input data has four layers: 0 (inventory), A (monitoring metrics), B (database objects) and C (slow log).
"""

__version__ = "0.1.0"
