"""Job registry, keyed by name. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dropmart.models import jobs as model_jobs
from dropmart.plans import jobs as warehouse_jobs
from dropmart.quality import jobs as quality_jobs
from dropmart.reports import jobs as report_jobs
from dropmart.streaming import jobs as streaming_jobs

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        warehouse_jobs,
        streaming_jobs,
        report_jobs,
        quality_jobs,
        model_jobs,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
