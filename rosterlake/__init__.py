"""Spark pipeline that loads monthly enrolment roster files into audited, published tables."""

from rosterlake.operators.enrich import AllowList
from rosterlake.plans.lake import Lake
from rosterlake.rules import Rules, RunContext

__all__ = ["AllowList", "Lake", "Rules", "RunContext"]
