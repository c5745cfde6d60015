"""Benchmark how mining scales with data volume and the number of workers."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from logstencil.operators.lines import mask_and_tokenize, classify_messages
from logstencil.operators.mining import mine_lines
from logstencil.runtime.literals import create_literal_df
from logstencil.runtime.sizing import core_count

_TRIAL_SCHEMA = """experiment STRING, data_share DOUBLE, workers INT, line_count BIGINT,
    num_templates BIGINT, seconds DOUBLE, lines_per_second DOUBLE, speed_up DOUBLE"""


def _time_mining(
    records: DataFrame, fraction: float, workers: int
) -> tuple[int, int, float]:
    start_time = time.perf_counter()
    lines = mask_and_tokenize(
        classify_messages(records.sample(fraction=fraction, seed=0)), batched=True
    )
    mined = mine_lines(lines, max_tasks=workers)
    line_count, template_count = mined.agg(F.sum("line_count"), count("*")).first()
    return line_count or 0, template_count, time.perf_counter() - start_time


def measure_scaling(
    records: DataFrame, fractions: Sequence[float] = (0.25, 0.5, 1.0)
) -> DataFrame:
    """Time mining on each fraction of ``records``, then on all records with each fraction of cores.

    No stage of a trial runs more than ``workers`` tasks. ``speed_up`` is a trial's throughput
    relative to the first trial in its ``experiment``: about 1 if the job scales linearly with the
    data, and ideally proportional to the number of workers.
    """
    spark = records.sparkSession
    cores = core_count(spark)
    experiments = {
        "data": [(fraction, cores) for fraction in sorted(fractions)],
        "workers": sorted(
            {(1.0, max(1, round(fraction * cores))) for fraction in fractions}
        ),
    }
    # Warm up first, so that plan compilation and worker startup do not skew the first trial.
    _time_mining(records, min(fractions), cores)
    timings, rows = {}, []
    for experiment, trials in experiments.items():
        baseline_throughput = None
        for trial in trials:
            if trial not in timings:
                timings[trial] = _time_mining(records, *trial)
            line_count, _, seconds = timings[trial]
            throughput = line_count / seconds
            baseline_throughput = baseline_throughput or throughput
            speed_up = throughput / baseline_throughput if throughput else None
            rows.append((experiment, *trial, *timings[trial], throughput, speed_up))
    return create_literal_df(spark, rows, _TRIAL_SCHEMA)
