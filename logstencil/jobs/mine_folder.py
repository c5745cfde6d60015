"""The main job: mine a folder tree of CSV exports into ranked template lists."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from logstencil.operators.lines import (
    limit_messages_per_type,
    mask_and_tokenize,
    classify_messages,
)
from logstencil.operators.mining import mine_lines
from logstencil.operators.template_metrics import get_most_frequent, summarize_mining
from logstencil.operators.user_masks import mask_and_tokenize_with_rules
from logstencil.runtime.scratch import materialize, scratch_scope
from logstencil.settings import DEFAULT_SETTINGS, MiningSettings
from logstencil.sinks.exports import read_report, write_report
from logstencil.sinks.ranked_lists import read_ranked_list, write_ranked_list
from logstencil.sinks.write_once import staged_overwrite
from logstencil.sources.csv_logs import read_csv_folder

TOP_TEMPLATES = 5


class MiningResult(NamedTuple):
    """Outputs of :func:`mine_folder`, each read back from the subfolder of the same name."""

    templates: DataFrame
    summary: DataFrame
    top_templates: DataFrame


def read_masked_lines(
    spark: SparkSession, folder: str, limit: int = 0, rules: DataFrame | None = None
) -> DataFrame:
    """Read and mask the lines of a CSV folder, including blank ones.

    If ``limit`` is set, only the first ``limit`` messages of each log type are kept.
    """
    messages = classify_messages(read_csv_folder(spark, folder))
    limited_messages = limit_messages_per_type(messages, limit, ["file_path", "seq"])
    if rules is None:
        return mask_and_tokenize(limited_messages, keep_blank=True, batched=True)
    return mask_and_tokenize_with_rules(limited_messages, rules, keep_blank=True)


def mine_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    settings: MiningSettings = DEFAULT_SETTINGS,
    limit: int = 0,
    rules: DataFrame | None = None,
) -> MiningResult:
    """Mine both log types in one scan and overwrite the results in ``output_folder``.

    Writes a ``count<TAB>template`` list to ``templates/log_type=<type>`` for each type that has
    lines, each type's message count, template count and compression to ``summary``, and its top
    five templates to ``top_templates``. A table of mask ``rules`` overrides the presets. Previous
    results stay in place until all new ones are written, and are then archived under ``_replaced``.
    """
    with scratch_scope(), staged_overwrite(spark, output_folder) as staging_folder:
        lines = read_masked_lines(spark, input_folder, limit, rules)
        mined = materialize(mine_lines(lines, settings))
        templates = mined.filter("template != ''")
        write_ranked_list(templates, f"{staging_folder}/templates", per=["log_type"])
        summary = summarize_mining(mined.selectExpr("*", "0 AS setting"), [settings])
        top_templates = get_most_frequent(templates, TOP_TEMPLATES)
        write_report(summary, f"{staging_folder}/summary")
        write_report(top_templates, f"{staging_folder}/top_templates")
    return MiningResult(
        read_ranked_list(spark, f"{output_folder}/templates", per=["log_type"]),
        read_report(spark, f"{output_folder}/summary", summary.schema),
        read_report(spark, f"{output_folder}/top_templates", top_templates.schema),
    )
