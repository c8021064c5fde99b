"""Customer health scoring on Spark.

From CRM accounts, contracts, metered usage and health snapshots, compute a monthly
0-100 health score per account, roll it up to account managers and regions by
recurring revenue, check and quarantine bad input, detect usage patterns and
anomalies, and serve portfolio reports. Every step is a DataFrame operator; the jobs
in ``acctpulse.plans.jobs`` run them over a folder of source tables.
"""

from .config import DEFAULT, HealthConfig

__all__ = ["DEFAULT", "HealthConfig"]
__version__ = "0.1.0"
