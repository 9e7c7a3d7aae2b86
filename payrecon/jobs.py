"""The catalogue of named jobs, each ``job(spark, folder, **parameters) -> DataFrame``."""

from __future__ import annotations

from payrecon.plans import (approx, cancellations, customers, discrepancies, identity, ingest, patterns, quality,
                            reconciliation, risk_model, service_analytics, service_history, service_report, snapshots, status_history,
                            survival, waves, workbook_reports)
from payrecon.streaming import ingest as stream_ingest
from payrecon.streaming import silence
from payrecon.streaming import status as status_streams

_MODULES = (service_report, cancellations, waves, snapshots, service_analytics, quality, status_history, approx,
            identity, customers, survival, patterns, reconciliation, service_history, discrepancies, ingest, risk_model,
            workbook_reports, stream_ingest, status_streams, silence)

# Functions of those modules that are building blocks, not jobs over a folder of tables.
_NOT_JOBS = {"compare_workbooks", "compare_workbook_snapshots", "detail_pair"}


def catalogue() -> dict:
    """Job name -> function, for every public ``(spark, folder, ...)`` function of the plan modules."""
    import inspect

    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in _NOT_JOBS or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                jobs[name] = fn
    return jobs
