"""Rule-based document quality filtering and host-level blocking.

If most of a host's documents fail the rules, its remaining documents are likely to include bad ones too. A
small host can have a high failure rate by chance, so each rate is shrunk towards the corpus mean using a beta
prior estimated from all hosts (empirical Bayes). Everything runs as SQL expressions, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from spendcast.functions.arrays import let
from spendcast.functions.sql import literal, named_columns, with_columns
from spendcast.llm.columns import TEXT_OR_EMPTY, WORD_PATTERN, extract_words
from spendcast.operators.joins import join_lookup
from spendcast.sources.staging import materialize

# Each rule is a predicate that is true when a document fails. The symbol and line thresholds follow Rae et al.,
# "Scaling Language Models: Methods, Analysis and Insights from Training Gopher" (2021).
BASE_RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
}
EXTRA_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}
MAX_FAILURE_RATE = 0.5

_WINDOW_WORDS = 5
_SYMBOL_PATTERN = "[#*$%&|<>]"
# Without clamping, prior strength would be infinite for underdispersed hosts and zero for fully polarised ones.
_DISPERSION_RANGE = (1e-4, 1 / 3)


def extract_domain(url: str) -> str:
    """Return SQL for a URL's lowercase host name without a leading ``www.`` or ``m.``, or null if it has no host."""
    return f"regexp_replace(lower(try_parse_url({url}, 'HOST')), '^(www|m)[.]', '')"


def compute_quality_metrics(docs: DataFrame, host: str = "source") -> DataFrame:
    """Return ``doc_id``, ``host`` (any SQL expression) and the metrics used by the rules for each input row.

    ``word_chars`` counts the code points in words, ``n_lines`` the lines containing a word and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by 5-grams that occur
    more than once in the text. All metrics are 0 for a null text.
    """
    parsed_df = docs.select(
        "doc_id",
        *named_columns(
            host=host,
            words=extract_words(TEXT_OR_EMPTY),
            lines=f"filter(split({TEXT_OR_EMPTY}, {literal('\n')}), line -> line RLIKE {literal(WORD_PATTERN)})",
            n_symbols=f"regexp_count({TEXT_OR_EMPTY}, {literal(_SYMBOL_PATTERN)})",
        ),
    )
    metrics = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "n_symbols",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words("words"),
        "n_lines": "size(lines)",
    }
    return parsed_df.select(
        "doc_id",
        "host",
        *named_columns(**{name: f"bigint({expr})" for name, expr in metrics.items()}),
    )


def evaluate_hosts(
    outcomes: DataFrame, max_failure_rate: float = MAX_FAILURE_RATE
) -> DataFrame:
    """Compute each host's smoothed ``host_failure_rate`` and ``host_blocked`` from rows of ``host`` and ``failed``.

    The prior's mean and between-host overdispersion are fitted with the method-of-moments estimator of
    Kleinman, "Proportions with Extraneous Variance" (1973). Null hosts are excluded.
    """
    non_null_df = outcomes.filter("host IS NOT NULL")
    host_stats = materialize(
        non_null_df.groupBy("host").agg(
            *named_columns(documents="count(*)", failures="count_if(failed)")
        )
    )
    moments = host_stats.selectExpr(
        "count(*)",
        "sum(documents)",
        "sum(failures)",
        "sum(pow(documents, 2))",
        "sum(pow(failures, 2) / documents)",
    )
    alpha, beta = fit_beta_prior(*moments.first())
    rate = f"(failures + {literal(alpha)}) / (documents + {literal(alpha + beta)})"
    return host_stats.selectExpr(
        "host",
        f"{rate} AS host_failure_rate",
        f"{rate} > {literal(max_failure_rate)} AS host_blocked",
    )


def fit_beta_prior(
    num_hosts: int,
    num_docs: int,
    num_failures: int,
    sum_squared_sizes: float,
    sum_squared_rates: float,
) -> tuple[float, float]:
    """Return the prior's alpha and beta from sums over hosts; ``sum_squared_rates`` is weighted by document count."""
    mean = num_failures / num_docs if num_hosts else 0.0
    dispersion = 0.0
    if 1 < num_hosts < num_docs and 0 < mean < 1:
        chi_squared = (sum_squared_rates - num_docs * mean**2) / (mean * (1 - mean))
        dispersion = (chi_squared - (num_hosts - 1)) / (
            num_docs - sum_squared_sizes / num_docs - (num_hosts - 1)
        )
    strength = 1 / min(max(dispersion, _DISPERSION_RANGE[0]), _DISPERSION_RANGE[1]) - 1
    return mean * strength, (1 - mean) * strength


def evaluate_documents(
    docs: DataFrame,
    host: str = "source",
    extra_rules: Mapping[str, str] = EXTRA_RULES,
    max_failure_rate: float = MAX_FAILURE_RATE,
) -> DataFrame:
    """Return each row's quality metrics with ``base_failed``, ``kept``, ``failed_rules`` and its host's status.

    A document is kept if it passes every rule and its host is not blocked. A document with a null host is
    evaluated on the rules alone. Duplicate rows are counted and returned separately. Texts are never truncated.
    Other columns are ignored.
    """
    rules = {**BASE_RULES, **extra_rules}
    failure_exprs = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)" for name, condition in rules.items()
    )
    metrics_df = with_columns(
        materialize(compute_quality_metrics(docs, host)),
        base_failed=" OR ".join(BASE_RULES.values()),
        failed_rules=f"array_compact(array({failure_exprs}))",
    )
    host_status_df = evaluate_hosts(
        metrics_df.selectExpr("host", "size(failed_rules) > 0 AS failed"),
        max_failure_rate,
    )
    joined_df = join_lookup(
        metrics_df, host_status_df, "host", ["doc_id"], "left"
    ).fillna({"host_blocked": False})
    detail_columns = [
        "failed_rules",
        "n_lines",
        "host",
        "host_failure_rate",
        "host_blocked",
    ]
    kept_expr = "size(failed_rules) = 0 AND NOT host_blocked AS kept"
    return joined_df.selectExpr(
        f"* EXCEPT ({', '.join(detail_columns)})", kept_expr, *detail_columns
    )


def _count_repeated_words(words: str) -> str:
    """Return SQL that counts the words covered by repeated n-grams.

    A hash check rules out repeats in most texts. In the rest, the n-grams are sorted so duplicates are adjacent.
    """
    starts = f"sequence(0, size({words}) - {_WINDOW_WORDS})"
    ngram = ", ".join(f"{words}[start + {offset}]" for offset in range(_WINDOW_WORDS))
    covered_word_count = let(
        f"""aggregate(transform(repeated, (start, at) -> least(start - get(repeated, at - 1), {_WINDOW_WORDS})),
            0, (total, gained) -> total + gained)""",
        windows=f"sort_array(transform({starts}, start -> struct(concat_ws(' ', {ngram}) AS text, start AS start)))",
        repeated="""sort_array(filter(windows, (own, at) ->
            own.text <=> get(windows, at - 1).text OR own.text <=> get(windows, at + 1).text).start)""",
    )
    distinct_hash_count = (
        f"size(array_distinct(transform({starts}, start -> xxhash64({ngram}))))"
    )
    return f"""CASE WHEN size({words}) <= {_WINDOW_WORDS} THEN 0
        WHEN {distinct_hash_count} > size({words}) - {_WINDOW_WORDS} THEN 0 ELSE {covered_word_count} END"""
