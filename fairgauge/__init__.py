"""fairgauge: fairness audits and pre-audit data profiles as Spark jobs.

Given a DataFrame of model predictions, true outcomes and protected attributes,
fairgauge counts confusion cells per group, derives twelve rates, compares them
with a reference group, and judges each group and attribute Fair or Unfair under
a tolerance. It also profiles a dataset before an audit: missing values,
distributions, imbalance, small groups and proxy variables.

Every step is a DataFrame transformation built from Spark's own expressions, so
the work on input rows happens in one pruned scan with partial aggregation and
everything after the first shuffle runs on small per-group tables.
"""

from fairgauge.plans.audit import AuditResult, audit, audit_binary, audit_multiclass
from fairgauge.plans.profile import ProfileResult, profile

__all__ = [
    "AuditResult",
    "ProfileResult",
    "audit",
    "audit_binary",
    "audit_multiclass",
    "profile",
]
