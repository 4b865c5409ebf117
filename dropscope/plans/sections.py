"""Section, component and term analytics over enrolment rows.

Section ``1`` is a recurring activity holding about a tenth of all enrolment
rows. Every per-section or per-component figure is therefore a grouped
aggregation with map-side partial aggregation, and distinct student counts
are two grouping levels ((group, student), then group) instead of one exact
distinct aggregate, so no single task receives the hot section's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropscope.functions.text import normalize_key, parse_int, strip
from dropscope.plans.enrolments import distinct_typed_enrolments, typed_enrolments


def _count(c: str | None = None):
    return F.count(F.lit(1)) if c is None else F.count(c)


def _rows_of(category: str):
    return F.sum((F.col("categoria") == category).cast("long"))


def section_outcome_stats(enrolment_rows: DataFrame, sections: DataFrame) -> DataFrame:
    """Per section: rows, distinct students, outcome counts, mean grade and
    failure rate among graded outcomes."""
    rows = distinct_typed_enrolments(
        enrolment_rows, ("id_turma", "id_discente", "categoria", "media_final")).where(
        F.col("id_turma").isNotNull())
    per_student = rows.groupBy("id_turma", "id_discente").agg(
        _count().alias("_rows"),
        _rows_of("aprovada").alias("_ap"), _rows_of("reprovada").alias("_rep"),
        _rows_of("trancada").alias("_tr"),
        F.sum("media_final").alias("_gs"), F.count("media_final").alias("_gn"))
    per_section = per_student.groupBy("id_turma").agg(
        F.sum("_rows").alias("rows"), F.count("id_discente").alias("students"),
        F.sum("_ap").alias("aprovada"), F.sum("_rep").alias("reprovada"),
        F.sum("_tr").alias("trancada"),
        (F.sum("_gs") / F.sum("_gn")).alias("mean_grade"))
    codes = sections.select("id_turma", "codigo_componente")
    graded = F.col("aprovada") + F.col("reprovada")
    return per_section.join(codes, "id_turma", "left").select(
        "id_turma", "codigo_componente", "rows", "students", "aprovada", "reprovada",
        "trancada", "mean_grade",
        F.when(graded > 0, F.col("reprovada") / graded).alias("fail_rate"))


def component_failure_top20(enrolment_rows: DataFrame, sections: DataFrame,
                            min_students: int = 30, top_n: int = 20) -> DataFrame:
    """The components with the highest failure rate among those graded for at
    least ``min_students`` students."""
    rows = distinct_typed_enrolments(
        enrolment_rows, ("id_turma", "id_discente", "categoria")).where(
        F.col("categoria").isin("aprovada", "reprovada"))
    # Counted per section first, so that the hot section's rows never meet in the join.
    per_section = rows.groupBy("id_turma", "id_discente").agg(
        _count().alias("_g"), _rows_of("reprovada").alias("_r"))
    with_code = per_section.join(sections.select("id_turma", "codigo_componente"), "id_turma")
    per_student = with_code.groupBy("codigo_componente", "id_discente").agg(
        F.sum("_g").alias("_g"), F.sum("_r").alias("_r"))
    per_code = per_student.groupBy("codigo_componente").agg(
        F.count("id_discente").alias("students"),
        F.sum("_g").alias("graded"), F.sum("_r").alias("_failed"))
    ranked = (per_code.where(F.col("students") >= min_students)
              .withColumn("fail_rate", F.col("_failed") / F.col("graded")))
    order = Window.orderBy(F.desc("fail_rate"), "codigo_componente")
    top = ranked.orderBy(F.desc("fail_rate"), "codigo_componente").limit(top_n)
    return top.select("codigo_componente", "students", "graded", "fail_rate",
                      F.row_number().over(order).alias("rank"))


def heavy_hitter_sections(enrolment_rows: DataFrame, top_n: int = 10) -> DataFrame:
    """The sections holding the most enrolment rows, with their share.

    The table total travels as one extra row next to the ``top_n`` sections,
    so the share is computed over ``top_n + 1`` rows without any join.
    """
    counts = enrolment_rows.groupBy("id_turma").agg(_count().alias("rows"))
    top = (counts.where(F.col("id_turma").isNotNull())
           .orderBy(F.desc("rows"), "id_turma").limit(top_n)
           .withColumn("_total", F.lit(False)))
    total = counts.agg(F.sum("rows").alias("rows")).select(
        F.lit(None).cast("bigint").alias("id_turma"), "rows", F.lit(True).alias("_total"))
    both = top.unionByName(total)
    everything = Window.partitionBy()
    order = Window.partitionBy("_total").orderBy(F.desc("rows"), "id_turma")
    return (both
            .withColumn("share", F.col("rows") / F.max(
                F.when(F.col("_total"), F.col("rows"))).over(everything))
            .withColumn("rank", F.row_number().over(order))
            .where(~F.col("_total"))
            .select("id_turma", "rows", "share", "rank"))


def section_capacity_use(sections: DataFrame, enrolment_rows: DataFrame) -> DataFrame:
    """Distinct enrolled students of each section against its capacity."""
    keyed = enrolment_rows.select(
        "id_turma", normalize_key("discente").alias("id_discente")).where(
        F.col("id_discente").isNotNull() & F.col("id_turma").isNotNull())
    per_pair = keyed.groupBy("id_turma", "id_discente").agg(_count().alias("_n"))
    per_section = per_pair.groupBy("id_turma").agg(F.count(F.lit(1)).alias("_students"))
    joined = sections.select("id_turma", "capacidade").join(per_section, "id_turma", "left")
    students = F.coalesce("_students", F.lit(0)).cast("long")
    cap = F.col("capacidade")
    return joined.select(
        "id_turma", "capacidade", students.alias("students"),
        F.when(cap.isNotNull() & (cap != 0), students / cap).alias("utilisation"),
        F.when(cap.isNotNull(), students > cap).alias("over_capacity"))


def approx_students_per_section(enrolment_rows: DataFrame, log_size: int = 14) -> DataFrame:
    """Rows per section and a HyperLogLog estimate of its distinct students.

    The sketch merges map-side, so the hot section costs one small sketch
    per task rather than an exact distinct set. A sketch grows with its number
    of students up to 2 ** ``log_size`` registers (a standard error of 0.8% with
    14), so the many small sections take little memory.
    """
    key = normalize_key("discente")
    keyed = enrolment_rows.where(F.col("id_turma").isNotNull()).select(
        "id_turma", F.when(key.isNotNull(), F.xxhash64(key)).alias("k"))
    return keyed.groupBy("id_turma").agg(
        _count().alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("k", F.lit(log_size))).alias("students_approx"))


def approx_grade_quantiles_by_course(enrolment_rows: DataFrame, sections: DataFrame,
                                     accuracy: int = 10_000) -> DataFrame:
    """Exact grade counts and approximate quartiles per owning course."""
    rows = distinct_typed_enrolments(enrolment_rows, ("id_turma", "media_final")).where(F.col("media_final").isNotNull())
    with_course = rows.join(sections.select("id_turma", "course_id"), "id_turma")
    q = F.percentile_approx("media_final", [0.25, 0.5, 0.75], accuracy)
    per = with_course.groupBy("course_id").agg(_count().alias("n"), q.alias("_q"))
    return per.select("course_id", "n", F.col("_q")[0].alias("p25"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def grade_histogram_by_component(enrolment_rows: DataFrame, sections: DataFrame) -> DataFrame:
    """Final grades per component in one-point bins (0 to 10)."""
    rows = distinct_typed_enrolments(enrolment_rows, ("id_turma", "media_final")).where(F.col("media_final").isNotNull())
    bin_ = F.least(F.greatest(F.floor("media_final"), F.lit(0)), F.lit(10)).cast("int")
    per_section = rows.groupBy("id_turma", bin_.alias("bin")).agg(_count().alias("n"))
    with_code = per_section.join(sections.select("id_turma", "codigo_componente"), "id_turma")
    return with_code.groupBy("codigo_componente", "bin").agg(F.sum("n").alias("n"))


def absence_by_outcome(enrolment_rows: DataFrame) -> DataFrame:
    """Absence statistics per outcome category."""
    rows = distinct_typed_enrolments(enrolment_rows, ("categoria", "numero_total_faltas"))
    return rows.groupBy("categoria").agg(
        _count().alias("rows"), F.count("numero_total_faltas").alias("with_absences"),
        F.avg("numero_total_faltas").alias("mean_absences"),
        F.max("numero_total_faltas").alias("max_absences"))


def outcome_category_counts(enrolment_rows: DataFrame) -> DataFrame:
    """Rows, distinct sections and distinct students per term and category.

    One pass over the rows; the two exact distinct counts share one expand
    step whose partial aggregation removes repeats before the shuffle.
    """
    rows = distinct_typed_enrolments(enrolment_rows, ("ano", "periodo", "categoria", "id_turma", "id_discente"))
    return rows.groupBy(strip("ano").alias("ano"), strip("periodo").alias("periodo"),
                        "categoria").agg(
        _count().alias("rows"), F.count_distinct("id_turma").alias("sections"),
        F.count_distinct("id_discente").alias("students"))


PANDEMIC_YEARS = (2020, 2021)


def term_outcome_trend(enrolment_rows: DataFrame) -> DataFrame:
    """Failure and withdrawal rates and mean grade per term."""
    rows = distinct_typed_enrolments(enrolment_rows, ("ano", "periodo", "categoria", "media_final")).select(
        parse_int("ano").alias("ano"), parse_int("periodo").alias("periodo"),
        "categoria", "media_final").where(
        F.col("ano").isNotNull() & F.col("periodo").isNotNull())
    per = rows.groupBy("ano", "periodo").agg(
        _count().alias("rows"), _rows_of("aprovada").alias("_ap"),
        _rows_of("reprovada").alias("_rep"), _rows_of("trancada").alias("_tr"),
        F.avg("media_final").alias("mean_grade"))
    graded = F.col("_ap") + F.col("_rep")
    return per.select(
        "ano", "periodo", "rows",
        F.when(graded > 0, F.col("_rep") / graded).alias("fail_rate"),
        (F.col("_tr") / F.col("rows")).alias("withdraw_rate"), "mean_grade",
        F.col("ano").isin(*PANDEMIC_YEARS).alias("pandemic"))


def co_enrolled_component_pairs(enrolment_rows: DataFrame, sections: DataFrame,
                                top_n: int = 100) -> DataFrame:
    """The component pairs most often taken by one student in one term.

    Pairs are formed per (student, term) from that student's distinct
    components in the term, a set bounded by a term's course load, never
    from all rows of a section; the hot section contributes one component
    per (student, term) like any other.
    """
    rows = (distinct_typed_enrolments(enrolment_rows, ("id_turma", "id_discente", "ano", "periodo"))
            .where(F.col("id_discente").isNotNull())
            .join(sections.select("id_turma", "codigo_componente"), "id_turma")
            .select("id_discente", strip("ano").alias("ano"),
                    strip("periodo").alias("periodo"), "codigo_componente")
            .distinct())
    left = rows.alias("a")
    right = rows.alias("b")
    pairs = left.join(
        right,
        (F.col("a.id_discente") == F.col("b.id_discente")) & (F.col("a.ano") == F.col("b.ano"))
        & (F.col("a.periodo") == F.col("b.periodo"))
        & (F.col("a.codigo_componente") < F.col("b.codigo_componente")))
    per_student = pairs.groupBy(
        F.col("a.codigo_componente").alias("code_a"),
        F.col("b.codigo_componente").alias("code_b"),
        F.col("a.id_discente").alias("id_discente")).agg(_count().alias("_terms"))
    per_pair = per_student.groupBy("code_a", "code_b").agg(
        F.sum("_terms").alias("together"), F.count(F.lit(1)).alias("students"))
    return per_pair.orderBy(F.desc("together"), "code_a", "code_b").limit(top_n)


def retake_pass_rate(cohort_enrolments: DataFrame, sections: DataFrame) -> DataFrame:
    """Per component: students who failed it and how many later passed it."""
    rows = (cohort_enrolments
            .join(sections.select("id_turma", "codigo_componente"), "id_turma")
            .withColumn("_t", parse_int("ano") * 2 + parse_int("periodo") - 1)
            .where(F.col("_t").isNotNull()))
    per_student = rows.groupBy("codigo_componente", "id_discente").agg(
        F.min(F.when(F.col("categoria") == "reprovada", F.col("_t"))).alias("_first_fail"),
        F.max(F.when(F.col("categoria") == "aprovada", F.col("_t"))).alias("_last_pass"))
    failed = per_student.where(F.col("_first_fail").isNotNull())
    per_code = failed.groupBy("codigo_componente").agg(
        F.count(F.lit(1)).alias("failed_students"),
        F.count(F.when(F.col("_last_pass") > F.col("_first_fail"), 1)).alias("later_passed"))
    return per_code.withColumn(
        "pass_rate", F.col("later_passed") / F.col("failed_students"))
