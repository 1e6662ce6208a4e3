"""Spark jobs that turn repeated scrapes of online-shop listings into a sized directory of active shops.

The work is split into small DataFrame -> DataFrame operators (``tokolens.operators``), column
expressions (``tokolens.functions``), typed table reads (``tokolens.sources``), the composed batch job
with its stored stage tables (``tokolens.plans``) and the streaming jobs (``tokolens.streaming``).
"""

__all__ = ["config", "session"]
