"""Lexicon-based sentiment scoring as Spark jobs.

The scorer follows the published rule-based method of Hutto and Gilbert
("VADER: A Parsimonious Rule-based Model for Sentiment Analysis of Social Media
Text", ICWSM 2014): word valences from a lexicon, adjusted by degree words,
negations, capitals, a contrastive conjunction and exclamation marks, summed and
normalised into [-1, 1].

Plan (texts are known by a SHA-256 digest, so a text repeated across many posts
never lands whole in one task):

1. explode each post's text into positioned tokens, with its counts of tokens,
   capitals and marks, and hash-join them with the lexicon (broadcast when a count
   proves it small, shuffled otherwise);
2. regroup only the tokens that the lexicon knows, by digest; a set of them merges
   equal texts before the shuffle;
3. sort them by position and apply the rules in one left-to-right ``aggregate``
   pass that carries the three previous ones, so the cost is linear;
4. join the scores back to the rows by digest (AQE splits a skewed digest).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import outer_trim_token, whitespace_tokens
from postpulse.operators.joins import join_side_table

WORD, EMOTICON = "word", "emoticon"
BOOSTER, DAMPENER, NEGATION, CONTRAST = "booster", "dampener", "negation", "contrast"
TEXT_KEY = "_text_key"
ENTRY_TYPE = "struct<pos:int,kind:string,valence:double,caps:boolean>"


@dataclass(frozen=True)
class RuleParams:
    """Constants of the rules. Modifier weights come from the lexicon itself."""

    caps_boost: float = 0.733          # added to the magnitude of an all-caps word
    decay: tuple = (1.0, 0.95, 0.9)    # degree-word effect at distance 1, 2, 3
    before_contrast: float = 0.5       # factor for words before the contrast word
    after_contrast: float = 1.5        # factor after it, unless the lexicon gives one
    exclamation_weight: float = 0.292  # per '!' (at most ``max_exclamations``)
    max_exclamations: int = 4
    question_weight: float = 0.18      # per '?' when there are 2 or 3
    many_questions: float = 0.96       # when there are more than 3
    alpha: float = 15.0                # normalisation: s / sqrt(s^2 + alpha)


def text_key(text: Column) -> Column:
    """The digest that identifies a text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def token_entries(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Texts (``_text_key``, ``text``; repeats allowed) -> one row per text that has
    a token of the lexicon: ``_text_key``, ``entries`` (these tokens in order, each
    with its position, kind and valence) and the text's counts of '!', '?', tokens
    and tokens in capitals. Emoticons match the token exactly; other kinds match it
    after trimming outer punctuation and lower-casing.
    """
    lex = lexicon.select("token", "kind", "valence").filter(F.col("token").isNotNull())
    emoticons = lex.filter(F.col("kind") == EMOTICON).select(
        F.col("token").alias("raw"), F.col("valence").alias("_emo_valence")
    )
    others = lex.filter(F.col("kind") != EMOTICON).select(
        F.col("token").alias("norm"), F.col("kind").alias("_kind"), F.col("valence").alias("_valence")
    )
    # Counts are computed before the explode: expressions next to a generator
    # are evaluated per generated row, and would carry the whole text per token.
    in_capitals = lambda t: (t == F.upper(t)) & (t != F.lower(t))
    counts = ["_bangs", "_questions", "_words", "_capitals"]
    counted = texts.withColumn("_tokens", whitespace_tokens("text")).select(
        TEXT_KEY, "_tokens",
        _count_char(F.col("text"), "!").alias("_bangs"),
        _count_char(F.col("text"), "?").alias("_questions"),
        F.size("_tokens").alias("_words"),
        F.size(F.filter("_tokens", in_capitals)).alias("_capitals"),
    )
    tokens = counted.select(
        TEXT_KEY, *counts, F.posexplode("_tokens").alias("pos", "raw"),
    ).withColumn("norm", F.lower(outer_trim_token(F.col("raw"))))
    looked = join_side_table(join_side_table(tokens, emoticons, "raw", "left"), others, "norm", "left")
    is_emo = F.col("_emo_valence").isNotNull()
    kind = F.when(is_emo, F.lit(EMOTICON)).otherwise(F.col("_kind"))
    valence = F.when(is_emo, F.col("_emo_valence")).otherwise(F.col("_valence"))
    entry = F.struct(
        F.col("pos").cast("int").alias("pos"), kind.alias("kind"),
        valence.alias("valence"), in_capitals(F.col("raw")).alias("caps"),
    )
    return looked.filter(kind.isNotNull()).groupBy(TEXT_KEY).agg(
        F.array_sort(F.collect_set(entry)).alias("entries"), *[F.first(c).alias(c.removeprefix("_")) for c in counts]
    )


def _rule_pass(entries: Column, bangs: Column, questions: Column, mixed_case: Column, p: RuleParams) -> Column:
    """The compound score from ordered entries in one left-to-right pass.

    The accumulator keeps the three previous entries, whether the first
    contrast word was passed, and the summed word valences before and after it,
    split into a part without and a part with the capitals boost, which applies
    to text of ``mixed_case`` only.
    """
    null_entry = F.lit(None).cast(ENTRY_TYPE)
    init = F.struct(
        null_entry.alias("p1"), null_entry.alias("p2"), null_entry.alias("p3"),
        F.lit(False).alias("after"), F.lit(p.after_contrast).alias("cw"),
        F.lit(0.0).alias("ab"), F.lit(0.0).alias("bb"), F.lit(0.0).alias("aa"), F.lit(0.0).alias("ba"),
    )

    def step(acc: Column, e: Column) -> Column:
        is_word = e["kind"].isin(WORD, EMOTICON)
        v0 = F.coalesce(e["valence"], F.lit(0.0))
        sign = F.when(v0 < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
        a = v0
        b = F.when(e["caps"] & (v0 != 0), sign * p.caps_boost).otherwise(F.lit(0.0))
        mult = F.lit(1.0)
        for prev in (acc["p1"], acc["p2"], acc["p3"]):
            decay = F.get(F.array(*map(F.lit, p.decay)), e["pos"] - prev["pos"] - 1)  # null if too far
            degree = F.coalesce(prev["kind"].isin(BOOSTER, DAMPENER) & decay.isNotNull(), F.lit(False))
            a = a + F.when(degree, prev["valence"] * sign * decay).otherwise(0.0)
            b = b + F.when(degree & prev["caps"], sign * p.caps_boost * decay).otherwise(0.0)
            negation = F.coalesce((prev["kind"] == F.lit(NEGATION)) & decay.isNotNull(), F.lit(False))
            mult = mult * F.when(negation, prev["valence"]).otherwise(1.0)
        a = F.when(is_word, a * mult).otherwise(0.0)
        b = F.when(is_word, b * mult).otherwise(0.0)
        is_contrast = F.coalesce(e["kind"] == F.lit(CONTRAST), F.lit(False))
        first_contrast = is_contrast & ~acc["after"]
        return F.struct(
            e.alias("p1"), acc["p1"].alias("p2"), acc["p2"].alias("p3"),
            (acc["after"] | is_contrast).alias("after"),
            F.when(first_contrast, F.coalesce(e["valence"], F.lit(p.after_contrast))).otherwise(acc["cw"]).alias("cw"),
            F.when(acc["after"], acc["ab"]).otherwise(acc["ab"] + a).alias("ab"),
            F.when(acc["after"], acc["bb"]).otherwise(acc["bb"] + b).alias("bb"),
            F.when(acc["after"], acc["aa"] + a).otherwise(acc["aa"]).alias("aa"),
            F.when(acc["after"], acc["ba"] + b).otherwise(acc["ba"]).alias("ba"),
        )

    def finish(acc: Column) -> Column:
        mixed = F.when(mixed_case, F.lit(1.0)).otherwise(F.lit(0.0))
        before = acc["ab"] + mixed * acc["bb"]
        after = acc["aa"] + mixed * acc["ba"]
        total = F.when(acc["after"], before * p.before_contrast + after * acc["cw"]).otherwise(before)
        bang_boost = F.least(bangs, F.lit(p.max_exclamations)) * p.exclamation_weight
        q = questions
        quest = F.when(q > 3, F.lit(p.many_questions)).when(q > 1, q * p.question_weight).otherwise(0.0)
        emphasis = bang_boost + quest
        s = F.when(total > 0, total + emphasis).when(total < 0, total - emphasis).otherwise(total)
        compound = F.round(s / F.sqrt(s * s + F.lit(p.alpha)), 4)
        return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), compound))

    return F.aggregate(entries, init, step, finish)


def text_scores(posts: DataFrame, lexicon: DataFrame, text_col: str = "clean_content",
                params: RuleParams = RuleParams()) -> DataFrame:
    """One row per distinct text of ``text_col`` with a token of the lexicon: ``_text_key``; ``rule_score``,
    the compound score; ``valence_sum`` and ``matched``, the summed valences
    and count of word and emoticon tokens; ``lexicon_score``, that sum
    normalised and rounded; ``positive_words``, ``negative_words``, ``negations``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    entries = token_entries(posts.select(text_key(text).alias(TEXT_KEY), text.alias("text")), lexicon)
    mixed_case = (F.col("capitals") > 0) & (F.col("capitals") < F.col("words"))
    e = F.col("entries")
    words = F.filter(e, lambda x: x["kind"].isin(WORD, EMOTICON))
    s = F.aggregate(words, F.lit(0.0), lambda a, x: a + x["valence"])
    matched = F.size(words)
    return entries.select(
        TEXT_KEY,
        F.coalesce(_rule_pass(e, F.col("bangs"), F.col("questions"), mixed_case, params), F.lit(0.0)).alias("rule_score"),
        s.alias("valence_sum"),
        matched.alias("matched"),
        F.when(matched > 0, F.round(s / F.sqrt(s * s + F.lit(params.alpha)), 4)).otherwise(F.lit(0.0)).alias("lexicon_score"),
        F.size(F.filter(words, lambda x: x["valence"] > 0)).cast("double").alias("positive_words"),
        F.size(F.filter(words, lambda x: x["valence"] < 0)).cast("double").alias("negative_words"),
        F.size(F.filter(e, lambda x: x["kind"] == F.lit(NEGATION))).cast("double").alias("negations"),
    )


def with_text_scores(posts: DataFrame, lexicon: DataFrame, text_col: str = "clean_content",
                     params: RuleParams = RuleParams()) -> DataFrame:
    """``posts`` plus every column of ``text_scores`` for its text (zero
    scores and counts where there is none)."""
    scores = text_scores(posts, lexicon, text_col, params)
    keyed = posts.withColumn(TEXT_KEY, text_key(F.col(text_col)))
    joined = keyed.join(scores, TEXT_KEY, "left").drop(TEXT_KEY)
    zeros = ["rule_score", "valence_sum", "lexicon_score", "positive_words", "negative_words", "negations"]
    return joined.fillna(0.0, subset=zeros).fillna(0, subset=["matched"])


def score_sentiment(
    posts: DataFrame, lexicon: DataFrame, text_col: str = "clean_content", params: RuleParams = RuleParams()
) -> DataFrame:
    """Adds ``sentiment_score``: the compound score of ``text_col``.

    Null, empty and white-space-only text scores exactly 0.0, and a text the
    rules cannot score scores 0.0 instead of failing the job. Row count and all
    other columns are unchanged; equal texts get equal scores.
    """
    scored = with_text_scores(posts.drop("sentiment_score"), lexicon, text_col, params)
    return scored.withColumn("sentiment_score", F.col("rule_score")).select(*posts.drop("sentiment_score").columns, "sentiment_score")


def token_valence_scores(posts: DataFrame, lexicon: DataFrame, text_col: str = "clean_content") -> DataFrame:
    """Word-valence-only score per row: post_id, event_date, matched tokens and
    the normalised sum of their valences (no rules)."""
    scored = with_text_scores(posts.select("post_id", "event_date", text_col), lexicon, text_col)
    return scored.select("post_id", "event_date", F.col("matched").cast("int").alias("matched"), "lexicon_score")


def enrich_with(
    posts: DataFrame,
    make_scorer,
    text_col: str = "clean_content",
    out_col: str = "sentiment_score",
    default: float = 0.0,
) -> DataFrame:
    """Adds ``out_col`` by applying a Python text scorer to every row.

    ``make_scorer()`` is called once per task (not per row) and returns a
    function ``str -> float``; texts reach it in Arrow batches through an
    iterator pandas UDF. A text whose scoring raises, and a blank text, gets
    ``default`` and the job goes on. Use it to plug in a model the lexicon
    rules do not cover; the built-in scorer (``score_sentiment``) stays in
    the JVM.
    """
    @F.pandas_udf("double")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = make_scorer()

        def one(text):
            if text is None or not str(text).strip():
                return default
            try:
                value = float(scorer(text))
            except Exception:
                return default
            return value if value == value else default

        for batch in batches:
            yield batch.map(one).astype("float64")

    return posts.withColumn(out_col, apply(F.col(text_col)))
