"""Which students drop out in the next term, predicted at the end of each term.

An example is a student at the end of a term they were enrolled in. It knows
what happened up to then and nothing later, so a score on later terms is what
the model would have reached in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropscope.functions.text import contains_dropout_word, parse_int, strip, t_text_flag
from dropscope.operators.metrics import auc_by_group
from dropscope.plans.features import LABEL
from dropscope.plans.reports import student_term_history, term_index

LAST_YEAR = 2024
FIRST_TEST_YEAR = 2022
FEATURES = (
    "sexo", "raca", "cotista", "idade", "periodo", "terms_since_admission", "terms_enrolled", "terms_skipped",
    "sections", "passed", "failed", "other_outcomes", "term_mean", "mean_change", "cum_sections", "cum_passed", "cum_failed",
    "failed_share", "cum_mean", "status_changes", "suspensions")


def next_term_examples(cohort: DataFrame, cohort_rows: DataFrame, status_rows: DataFrame) -> DataFrame:
    """One row per student and enrolled term: id_discente, ano, periodo, FEATURES and the label.

    The label is 1 if the student's first dropout status falls in the following
    term. Terms from the dropout on are left out. Unknown numbers are -1.
    """
    history = student_term_history(cohort_rows).where(F.col("ano") <= LAST_YEAR).withColumn("t", term_index(F.col("ano"), F.col("periodo")))
    dated = status_rows.withColumn("t", term_index(F.col("change_year"), F.col("change_term"))).where("t is not null")
    dropouts = dated.where(contains_dropout_word("situacao")).groupBy("id_discente").agg(F.min("t").alias("dropout"))

    # Status changes stand among the terms as events, so that running totals are taken in one pass per student.
    changes = dated.groupBy("id_discente", "t").agg(
        F.count("*").alias("changes"), F.count(F.when(F.col("situacao").startswith("TRANCAD"), 1)).alias("suspended"))
    events = history.withColumn("kind", F.lit(1)).unionByName(changes.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    # A student has at most a few dozen terms. A summer term has the number of the term after it.
    order = Window.partitionBy("id_discente").orderBy("t", "kind", "ano")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = lambda c: F.coalesce(F.sum(c).over(upto), F.lit(0))
    running = events.select(
        "*", so_far("sections").alias("cum_sections"), so_far("failed").alias("cum_failed"), so_far("changes").alias("status_changes"),
        so_far("suspended").alias("suspensions"), F.count("ano").over(upto).alias("terms_enrolled"),
        F.min(F.when(F.col("ano").isNotNull(), F.col("t"))).over(upto).alias("first_t"),
        F.last("term_mean", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("mean_before"))

    admitted = term_index(parse_int("ano_ingresso"), parse_int("periodo_ingresso"))
    people = cohort.select("id_discente", F.coalesce(strip("sexo"), F.lit("")).alias("sexo"), F.coalesce(strip("raca"), F.lit("")).alias("raca"),
                           t_text_flag("cotista").alias("cotista"), parse_int("ano_nascimento").alias("born"), admitted.alias("admitted"))
    rows = (running.where("ano is not null").join(people, "id_discente").join(dropouts, "id_discente", "left")
            .where("dropout is null or t < dropout"))
    known = lambda c: F.coalesce(c, F.lit(-1)).cast("double")
    values = {
        "idade": F.col("ano") - F.col("born"), "terms_since_admission": F.col("t") - F.col("admitted"),
        "terms_skipped": F.col("t") - F.col("first_t") + 1 - F.col("terms_enrolled"),
        "other_outcomes": F.col("sections") - F.col("passed") - F.col("failed"),
        "mean_change": F.coalesce(F.col("term_mean") - F.col("mean_before"), F.lit(0)),
        "failed_share": F.col("cum_failed") / F.greatest("cum_sections", F.lit(1))}
    return rows.select(
        "id_discente", F.col("ano").cast("int").alias("ano"), F.col("periodo").cast("int").alias("term"),
        *[F.col(c) if c in ("sexo", "raca") else known(values.get(c, F.col(c))).alias(c) for c in FEATURES],
        F.coalesce(F.col("t") + 1 == F.col("dropout"), F.lit(False)).cast("int").alias(LABEL))


def scores_by_term(scored: DataFrame) -> DataFrame:
    """Examples, dropouts and AUC of each term, from rows with ``probability`` and the label."""
    counts = auc_by_group(scored, ["ano", "term"], "probability", LABEL)
    return counts.select("ano", F.col("term").alias("periodo"), (F.col("positives") + F.col("negatives")).alias("examples"),
                         F.col("positives").alias("dropouts"), "auc")
