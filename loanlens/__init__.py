"""Loan portfolio analytics and servicing jobs for Apache Spark."""

from loanlens.session import build_session
from loanlens.sources.portfolio import Portfolio
from loanlens.sources.warehouse import Warehouse

__all__ = ["Portfolio", "Warehouse", "build_session"]
