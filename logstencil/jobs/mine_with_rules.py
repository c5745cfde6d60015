"""Mine a log table with user-defined masking rules."""

from pyspark.sql import DataFrame

from logstencil.operators.lines import classify_messages
from logstencil.operators.mining import mine_shards_then_merge
from logstencil.operators.user_masks import mask_and_tokenize_with_rules
from logstencil.runtime.files import unused
from logstencil.runtime.scratch import materialize
from logstencil.settings import DEFAULT_SETTINGS, MiningSettings
from logstencil.sinks.ranked_lists import write_ranked_list


def mine_with_rules(
    records: DataFrame,
    rules: DataFrame,
    output_folder: str,
    settings: MiningSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Mask with ``rules`` only, cluster each ``source_file`` and merge the clusters.

    An invalid pattern fails before any record is read. Writes one ranked list per log type to
    ``<output_folder>/templates``. Returns ``log_type, first_seq, template, line_count``.
    """
    templates_path = unused(records.sparkSession, f"{output_folder}/templates")
    lines = mask_and_tokenize_with_rules(classify_messages(records), rules)
    merged = mine_shards_then_merge(lines, "source_file", [settings])
    templates = materialize(
        merged.select("log_type", "first_seq", "template", "line_count")
    )
    write_ranked_list(templates, templates_path, per=["log_type"])
    return templates
