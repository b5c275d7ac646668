"""Quality rules kept as a ledger: measure once, store failed rules as bits, decide by policy.

Each rule is a condition on a text's measurements. The ledger holds the measurements and a bit mask
of the rules a text failed, so that another policy, or the effect of one rule, needs no second look
at the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martgraph.llm.frames import free_name, read_documents
from martgraph.llm.measures import text_measures

#: Rule name -> SQL condition on the measurements under which a text fails. Bit i is rule i; append
#: new rules at the end so that stored ledgers keep their meaning.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "mostly_capitals": "n_upper > n_lower",
    "flagged_terms": "n_flagged >= 2",
    "repeated_lines": "n_dup_lines >= 3 AND 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}

BASE_RULES = ("few_words", "repeated_windows")

#: Versioned policies: the rules that reject a text.
POLICIES = {"base": BASE_RULES, "strict-1": tuple(RULES)}


def rule_mask(names: tuple[str, ...]) -> int:
    """Bit mask of some rules."""
    order = list(RULES)
    return sum(1 << order.index(name) for name in names)


def with_ledger(docs: DataFrame, column: str) -> DataFrame:
    """Add a struct column of measurements and ``failed_rules``, the bit mask of failed rules.

    A null or empty text has no words, so it fails ``few_words``. Repeated rows and repeated ids are
    judged row by row. Other columns of ``docs`` are kept as they are; ``column`` must be free.
    """
    measured = docs.withColumn(column, text_measures(F.col("text")))
    names = measured.schema[column].dataType.fieldNames()
    bits = [F.when(_condition(rule, column, names), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn(column, F.col(column).withField("failed_rules", failed))


def _condition(rule: str, column: str, names: list[str]) -> Column:
    words = [f"`{column}`.{word}" if word in names else word for word in rule.split()]
    return F.expr(" ".join(words))


def passes(failed_rules: Column, policy: str) -> Column:
    """True where none of the policy's rules failed."""
    return failed_rules.bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: texts it fails, and texts that would pass without it.

    ``ledger`` needs a ``failed_rules`` column. The rows are first counted by mask, so the rules are
    compared over a few hundred rows at most. An empty ledger gives zeros.
    """
    mask = rule_mask(POLICIES[policy])
    counts = (ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("failed"))
              .agg(F.count("*").alias("n")))
    totals = []
    for rule in POLICIES[policy]:
        bit = rule_mask((rule,))
        hit = F.when(F.col("failed").bitwiseAND(F.lit(bit)) != 0, F.col("n")).otherwise(0)
        alone = F.when(F.col("failed") == bit, F.col("n")).otherwise(0)
        totals.append(F.struct(F.lit(rule).alias("rule"),
                               F.coalesce(F.sum(hit), F.lit(0)).alias("n_failed"),
                               F.coalesce(F.sum(alone), F.lit(0)).alias("n_only_this_rule")))
    return counts.agg(F.array(*totals).alias("rules")).select(F.inline("rules"))


def keep_good_documents(docs: DataFrame, policy: str = "strict-1") -> DataFrame:
    """The rows of ``docs`` whose text passes a policy, with their columns unchanged."""
    ledger = free_name(docs, "ledger")
    return (with_ledger(docs, ledger)
            .filter(passes(F.col(ledger).getField("failed_rules"), policy)).drop(ledger))


def quality_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of every document, with the verdicts of the base and the current policy."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    judged = with_ledger(docs, "ledger").select("doc_id", "ledger.*")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(F.col("failed_rules"), "base")).alias("base_failed"),
        passes(F.col("failed_rules"), "strict-1").alias("kept"),
        "failed_rules", "n_lines", "n_upper", "n_lower", "n_digits", "n_flagged")
