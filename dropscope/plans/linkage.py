"""Students who are probably one person under several enrolment keys.

Registration forms hold names, birth dates and a hash of the national id
number, all of which can be missing, misspelled or changed. Forms that share one
of several blocking keys are compared field by field. How much an agreement
counts follows from how often it occurs by chance, which is counted over all
forms, and from how often it occurs for one person, which is learned from the
compared pairs by expectation-maximisation.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropscope.functions.text import fold_status, normalize_key, parse_int
from dropscope.plans.students import current_rows, dropout_label
from dropscope.session import run_dir
from dropscope.sources.tables import stored

#: An id number given with more birth dates than this isn't one person's, such as a number of zeros.
MOST_BIRTH_DATES = 3
#: Pairs are reported from this probability on.
MIN_PROBABILITY = 0.9
AGREE, SWAPPED, DIFFER, MISSING = "agree", "swapped", "differ", "missing"
#: What is compared, and the outcomes of which chance and the learned rates are known.
FIELDS: Mapping[str, tuple[str, ...]] = {
    "first_name": (AGREE, DIFFER), "middle_names": (AGREE, DIFFER), "last_name": (AGREE, DIFFER),
    "mother": (AGREE, DIFFER), "birth_date": (AGREE, SWAPPED, DIFFER), "id_number": (AGREE, DIFFER)}


def _with_own_numbers(forms: DataFrame) -> DataFrame:
    """Forms whose id number is null if people with many different birth dates gave it."""
    dates = forms.where("id_number is not null").select("id_number", "birth_key").distinct()
    shared = (dates.groupBy("id_number").agg(F.count("birth_key").alias("n")).where(F.col("n") > MOST_BIRTH_DATES)
              .select(F.col("id_number").alias("shared")))
    return forms.join(shared, F.col("id_number") == F.col("shared"), "left").withColumn(
        "id_number", F.when(F.col("shared").isNull(), F.col("id_number"))).drop("shared")


def compared_fields(registration_forms: DataFrame) -> DataFrame:
    """Each different form as (id_discente, fields to compare, birth_key).

    Names are folded to upper-case ASCII with single spaces; empty ones are
    null. ``birth_key`` is the same for a date with day and month swapped.
    """
    name = lambda c: F.regexp_replace(fold_status(c), " +", " ")
    known = lambda c: F.when(c != "", c)
    # Columns of their own, so that each name is cleaned once and not for every field taken from it.
    cleaned = registration_forms.select("id_discente", "data_nascimento", "documento_hash",
                                        F.split(name("nome"), " ").alias("words"), name("nome_mae").alias("mother"))
    words = F.col("words")
    date = F.col("data_nascimento")
    day, month = F.day(date), F.month(date)
    forms = cleaned.select(
        normalize_key("id_discente").alias("id_discente"),
        known(words[0]).alias("first_name"),
        known(F.array_join(F.slice(words, 2, F.greatest(F.size(words) - 2, F.lit(0))), " ")).alias("middle_names"),
        F.when(F.size(words) > 1, known(F.element_at(words, -1))).alias("last_name"),
        known(F.col("mother")).alias("mother"), date.alias("birth_date"), F.col("documento_hash").alias("id_number"),
        F.concat_ws("-", F.year(date), F.least(day, month), F.greatest(day, month)).alias("birth_key"))
    forms = forms.withColumn("birth_key", F.when(F.col("birth_date").isNotNull(), F.col("birth_key")))
    forms = forms.where("id_discente is not null").distinct()
    return _with_own_numbers(stored(forms, run_dir(registration_forms.sparkSession, "linkage", "cleaned")))


def _blocking_keys() -> Column:
    """Keys of which two forms of one person share at least one, as far as they can be built."""
    second = F.split(F.coalesce("middle_names", "last_name", F.lit("")), " ")[0]
    parts = {
        "number": ("id_number",),
        "birth": ("birth_key", "first_name", second),
        "mother": ("mother", "first_name"),
        "name": (F.year("birth_date"), "first_name", "middle_names", "last_name"),
    }
    # concat gives null if a part is missing.
    keys = F.array(*[F.concat(F.lit(name + "|"), *[F.concat(F.col(c) if isinstance(c, str) else c.cast("string"), F.lit("|"))
                                                   for c in columns]) for name, columns in parts.items()])
    return F.filter(keys, lambda key: key.isNotNull())


def _comparison(field: str) -> Column:
    a, b = F.col("a." + field), F.col("b." + field)
    outcome = F.when(a.isNull() | b.isNull(), MISSING).when(a == b, AGREE)
    if field == "birth_date":
        outcome = outcome.when(F.col("a.birth_key") == F.col("b.birth_key"), SWAPPED)
    return outcome.otherwise(DIFFER).alias(field)


def compared_pairs(forms: DataFrame) -> DataFrame:
    """Pairs of keys (id_discente < other_id) that share a blocking key, with the outcome for each field.

    A pair has a row for each different set of outcomes among its forms.
    """
    person = F.struct("id_discente", *FIELDS, "birth_key")
    blocks = forms.select(F.explode(_blocking_keys()).alias("block"), person.alias("p"))
    pairs = (blocks.select("block", F.col("p").alias("a")).join(blocks.select("block", F.col("p").alias("b")), "block")
             .where(F.col("a.id_discente") < F.col("b.id_discente")))
    return pairs.select(F.col("a.id_discente").alias("id_discente"), F.col("b.id_discente").alias("other_id"),
                        *map(_comparison, FIELDS)).distinct()


def chance_rates(forms: DataFrame) -> dict[str, dict[str, float]]:
    """How often two forms of different people have each outcome, from the counts of all values."""
    def agreement(column: str) -> float:
        counts = forms.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").cast("double").alias("n"))
        same, total = counts.agg(F.sum(F.col("n") * (F.col("n") - 1)), F.sum("n")).first()
        return same / (total * (total - 1)) if total and total > 1 else 0.0

    rates = {}
    for field, outcomes in FIELDS.items():
        agree = agreement(field)
        rates[field] = {AGREE: agree}
        if SWAPPED in outcomes:
            rates[field][SWAPPED] = max(0.0, agreement("birth_key") - agree)
        rates[field] = {outcome: max(rate, 1e-9) for outcome, rate in rates[field].items()}
        rates[field][DIFFER] = 1 - sum(rates[field].values())
    return rates


def learned_rates(patterns: list[tuple[tuple[str, ...], float]], chance: dict[str, dict[str, float]],
                  all_pairs: float, rounds: int = 100) -> tuple[dict[str, dict[str, float]], float]:
    """How often two forms of one person have each outcome, and the share of such pairs among all.

    ``patterns`` has each set of outcomes with its number of compared pairs.
    Pairs that share no blocking key count as different people.
    """
    rates = {field: dict.fromkeys(outcomes, 0.1 / len(outcomes)) | {AGREE: 0.9} for field, outcomes in FIELDS.items()}
    share = min(0.5, len(patterns) / max(all_pairs, 1))
    for _ in range(rounds):
        hits = {field: dict.fromkeys(outcomes, 0.1) for field, outcomes in FIELDS.items()}
        total = 0.0
        for outcomes, count in patterns:
            found = count * probability(outcomes, rates, chance, share)
            total += found
            for field, outcome in zip(FIELDS, outcomes, strict=True):
                if outcome != MISSING:
                    hits[field][outcome] += found
        rates = {field: {o: n / sum(h.values()) for o, n in h.items()} for field, h in hits.items()}
        share = min(0.5, max(total, 0.1) / max(all_pairs, 1))
    return rates, share


def probability(outcomes: tuple[str, ...], rates: dict, chance: dict, share: float) -> float:
    """That a pair with these outcomes is one person; a missing value says nothing."""
    odds = math.log(share / (1 - share)) + sum(
        math.log(rates[field][outcome] / chance[field][outcome])
        for field, outcome in zip(FIELDS, outcomes, strict=True) if outcome != MISSING)
    return 1 / (1 + math.exp(-min(max(odds, -500), 500)))


def same_person_candidates(registration_forms: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Pairs of keys that are probably one person: id_discente < other_id, probability and the outcome for each field.

    Each pair is reported once, with its likeliest forms.
    """
    # Both are read many times below.
    path = run_dir(registration_forms.sparkSession, "linkage")
    forms = stored(compared_fields(registration_forms), path + "/forms")
    pairs = stored(compared_pairs(forms), path + "/pairs")
    # At most a few hundred different sets of outcomes exist, however many pairs there are.
    found = pairs.groupBy(*FIELDS).agg(F.count("*").alias("n")).collect()
    patterns = [(tuple(r[f] for f in FIELDS), float(r["n"])) for r in found]
    chance, people = chance_rates(forms), forms.count()
    rates, share = learned_rates(patterns, chance, people * (people - 1) / 2)
    scored = [(*outcomes, probability(outcomes, rates, chance, share)) for outcomes, _ in patterns]
    schema = ", ".join([*(f"{f} string" for f in FIELDS), "probability double"])
    likely = pairs.sparkSession.createDataFrame([s for s in scored if s[-1] >= min_probability], schema)
    best = pairs.join(F.broadcast(likely), [*FIELDS]).groupBy("id_discente", "other_id").agg(
        F.max(F.struct("probability", *FIELDS)).alias("best"))
    return best.select("id_discente", "other_id", "best.*")


def dropout_returns(student_records: DataFrame, same_person: DataFrame) -> DataFrame:
    """Each dropout with whether they came back later under another key, as whom and to which course.

    ``same_person`` has pairs (id_discente, other_id). Admissions compare by
    year, then term; a key whose admission can't be read compares with none,
    and ``returned`` is null for a dropout like that. The earliest later
    admission counts, ties going to the smaller key.
    """
    admission = F.struct(parse_int("ano_ingresso").alias("year"), parse_int("periodo_ingresso").alias("term"))
    current = current_rows(student_records, ["id_curso", "ano_ingresso", "periodo_ingresso"]).select(
        "id_discente", "id_curso", F.when(admission["year"].isNotNull() & admission["term"].isNotNull(), admission).alias("admitted"))
    dropouts = dropout_label(student_records).where("aluno_evadio = 1").select("id_discente").join(current, "id_discente")
    pairs = same_person.select("id_discente", "other_id")
    pairs = pairs.unionAll(pairs.select("other_id", "id_discente"))
    others = current.select(F.col("id_discente").alias("other_id"), F.col("id_curso").alias("other_course"),
                            F.col("admitted").alias("other_admitted"))
    later = (pairs.join(dropouts, "id_discente").join(others, "other_id")
             .where(F.col("other_admitted") > F.col("admitted"))
             .groupBy("id_discente").agg(F.min(F.struct("other_admitted", "other_id", "other_course")).alias("next")))
    return dropouts.join(later, "id_discente", "left").select(
        "id_discente", "id_curso", F.when(F.col("admitted").isNotNull(), F.col("next").isNotNull()).alias("returned"),
        F.col("next.other_id").alias("returned_as"), F.col("next.other_course").alias("returned_course"))
