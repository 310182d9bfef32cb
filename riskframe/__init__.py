"""riskframe: risk-register analytics on Apache Spark.

Rate risks on a probability/impact matrix, find those above an organisation's risk
appetite, count and chart them, compute treatment KPIs, and apply logged changes to
the register, all as DataFrame operations that scale with the cluster.
"""

from riskframe.policy import Policy

__all__ = ["Policy"]
__version__ = "0.1.0"
