"""Resumable end-to-end pipeline from CSV exports to the fleet's key findings."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from heliofleet.plans import analysis
from heliofleet.plans.dashboard import refresh_dashboard
from heliofleet.plans.load import load_exports
from heliofleet.settings import DEFAULTS, Settings
from heliofleet.sources import filesystem
from heliofleet.sources.store import Store

logger = logging.getLogger(__name__)


def run_all(
    export_dir: str, store: Store, settings: Settings = DEFAULTS, strict: bool = False
) -> DataFrame:
    """Load the exports in ``export_dir`` into ``store``, run every analysis on them, and return the key findings.

    Progress is recorded after each stage. An interrupted run resumes from its first incomplete stage if the files and
    settings are unchanged. Any other run starts from the load stage, so all outputs derive from the same input.
    """
    stages = {
        "load": lambda: load_exports(export_dir, store, settings, strict),
        "quality": lambda: analysis.check_quality(store, store, settings),
        "model": lambda: analysis.model_performance(store, store, settings),
        "flags": lambda: analysis.flag_issues(store, store, settings),
        "dashboard": lambda: refresh_dashboard(store, store, settings),
    }
    progress_path = f"{store.root}/progress.json"
    run_config = {
        "input": _fingerprint(store.spark, export_dir),
        "settings": asdict(settings),
        "strict": strict,
    }
    progress = filesystem.read_record(store.spark, progress_path)
    resuming = (
        progress is not None
        and progress["run"] == run_config
        and len(progress["finished"]) < len(stages)
    )
    finished_stages = progress["finished"] if resuming else []
    filesystem.write_record(
        store.spark, progress_path, {"run": run_config, "finished": finished_stages}
    )
    for name, run_stage in stages.items():
        if name not in finished_stages:
            logger.info("Starting the %s stage.", name)
            run_stage()
            finished_stages.append(name)
            filesystem.write_record(
                store.spark,
                progress_path,
                {"run": run_config, "finished": finished_stages},
            )
    return store.report("fleet_findings")


def _fingerprint(spark: SparkSession, export_dir: str) -> list[int]:
    """Return a fingerprint that changes when a CSV file is added, removed or rewritten. Reads only file metadata."""
    files = spark.read.format("binaryFile").load(export_dir, pathGlobFilter="*.csv")
    return list(
        files.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )
