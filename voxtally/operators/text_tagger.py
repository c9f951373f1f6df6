"""Tags learned from the words of other feedback.

A naive Bayes model over word sets, held as counts: for each word the labelled rows that hold
it, per label. A row is judged by these counts less its own share in them, so its own labels
never speak for themselves, and no second model is needed to check labels that are already
there. Log probabilities are summed as whole numbers, which makes the sums, and hence the
tags, independent of the order in which tasks add them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.functions.labels import LABEL_DOMAINS, ROOT_CAUSES
from voxtally.functions.text import letter_words

WORD_SLOTS = 1 << 17
"""Words share this many slots, so the counts can be sent to every task however large the vocabulary is."""
UNITS = 1_000_000
SMOOTHING = 0.5
NO_WORD = -1


def label_scores(rows: DataFrame, domains: Mapping[str, Sequence[str]], labels: Mapping[str, str]) -> DataFrame:
    """How well each label fits each row's text, judged by all other rows.

    ``rows`` holds a unique ``review_id``, ``raw_text`` and, for every field of ``domains``, a
    column of known labels, which ``labels`` names. Labels that are null or outside the
    field's domain teach nothing. Returns ``review_id`` and per field an array of structs
    ``score`` (log probability in millionths), ``order`` and ``label``, in the domain's order.
    """
    classes = [(field, value) for field, values in domains.items() for value in values]
    own = {(field, value): F.coalesce(F.col(labels[field]) == value, F.lit(False)) for field, value in classes}
    named = {key: f"c{number}" for number, key in enumerate(classes)}
    slots = F.array_distinct(F.transform(letter_words(F.col("raw_text")), lambda word: F.pmod(F.xxhash64(word), F.lit(WORD_SLOTS)).cast("int")))
    words = rows.select("review_id", F.explode(F.concat(F.array(F.lit(NO_WORD)), slots)).alias("slot"), *[own[key].alias(f"own_{named[key]}") for key in classes])
    counts = words.groupBy("slot").agg(*[F.count_if(f"own_{name}").alias(name) for name in named.values()])
    # every row counts under NO_WORD once, which gives the totals: one row, taken to the plan as literals
    totals = rows.agg(*[F.count_if(own[key]).alias(named[key]) for key in classes]).first()

    known = words.join(F.broadcast(counts), "slot", "left")
    terms = []
    for field, value in classes:
        name = named[field, value]
        mine = F.col(f"own_{name}").cast("int")
        any_mine = sum(F.col(f"own_{named[field, other]}").cast("int") for other in domains[field])
        rest = totals[name] - mine + 2 * SMOOTHING
        in_field = sum(totals[named[field, other]] for other in domains[field]) - any_mine + len(domains[field]) * SMOOTHING
        share = F.when(F.col("slot") == NO_WORD, (totals[name] - mine + SMOOTHING) / in_field).otherwise((F.coalesce(name, F.lit(0)) - mine + SMOOTHING) / rest)
        terms.append(F.sum(F.round(F.ln(share) * UNITS).cast("long")).alias(name))
    scored = known.groupBy("review_id").agg(*terms)

    def ranked(field: str) -> Column:
        entries = [F.struct(F.col(named[field, value]).alias("score"), F.lit(-order).alias("order"), F.lit(value).alias("label")) for order, value in enumerate(domains[field])]
        return F.array(*entries).alias(field)

    return scored.select("review_id", *[ranked(field) for field in domains])


def tag_from_text(latest: DataFrame) -> DataFrame:
    """The sentiment, root cause and urgency that each row's text suggests, learned from the other rows' labels."""
    scores = label_scores(latest, LABEL_DOMAINS, {field: f"_true_{field}" for field in LABEL_DOMAINS})
    return scores.select("review_id", *[F.array_max(field)["label"].alias(field) for field in LABEL_DOMAINS])


def suspect_tags(tagged: DataFrame, margin: float = 2.0) -> DataFrame:
    """Tagged rows with the root cause that their text fits better, if there is one.

    ``tagged`` holds ``review_id``, ``raw_text`` and ``root_cause``. The texts of all other
    rows with a tag say what is usual for it; another cause is suggested where it is more
    than ``margin`` (a difference of log probabilities) more likely than the row's own tag.
    """
    scores = label_scores(tagged, {"root_cause": ROOT_CAUSES}, {"root_cause": "root_cause"}).withColumnRenamed("root_cause", "causes")
    best = F.array_max("causes")
    held = F.filter("causes", lambda cause: cause["label"] == F.col("root_cause"))[0]["score"]
    better = (best["label"] != F.col("root_cause")) & (F.coalesce(best["score"] - held > margin * UNITS, F.lit(True)))
    return tagged.select("review_id", "root_cause").join(scores, "review_id").select("review_id", "root_cause", F.when(better, best["label"]).alias("suggested_cause"))
