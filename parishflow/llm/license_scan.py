"""Licenses named or quoted in texts, found by ordered signature rules in Spark SQL functions.

A text becomes its words.  Where a word stands that a signature can begin with, the rules of
that word are tried on the words that follow, so most of a text meets no pattern at all.  A
detection that lies within one of higher priority, or within a longer one of the same, does
not count: "MPL 2.0" is that version, not also the family.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parishflow.llm.license_rules import Rule, license_rules

# Names whose every place is reported, whatever else is found there: phrase and label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Words that the longest signature can cover.
SPAN = 64
RULE_MAP = "map<string, array<struct<label: string, pattern: string, priority: int, confidence: double, phrase: boolean>>>"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case; every character beyond ASCII counts as a letter."""
    # The Kelvin sign is the only letter beyond ASCII whose lower case is an ASCII letter alone.
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u212b"))
    return F.array_remove(F.split(F.lower(plain), NO_WORD), "")


def _rule_table(rules: list[Rule], phrases: dict[str, str]) -> dict[str, list[dict]]:
    """The rules by the words that their matches can begin with."""
    by_word: dict[str, list[dict]] = {}
    every = [(asdict(rule), False) for rule in rules]
    every += [(asdict(Rule(label, (phrase.split()[0],), phrase, 0, 0.5)), True) for phrase, label in phrases.items()]
    for rule, phrase in every:
        for word in rule["keywords"]:
            by_word.setdefault(word, []).append(rule | {"pattern": f"^(?:{rule['pattern']})(?= |$)", "phrase": phrase})
    return by_word


def scan_licenses(
    docs: DataFrame, key: str = "doc_id", text: str = "text", rules: list[Rule] | None = None, phrases: dict[str, str] = PHRASES
) -> DataFrame:
    """Per row of ``docs``: the key, n_words and ``licenses``, what was found, in order.

    Each is a struct of first and last (words, counted from 0), label, confidence (0 to 1)
    and phrase, which tells places of ``phrases``.  Those are always reported; other
    detections only if none of higher priority, or longer and of the same, covers them.  Null and empty texts have none.
    """
    by_word = _rule_table(license_rules() if rules is None else rules, phrases)
    table = F.from_json(F.lit(json.dumps(by_word)), RULE_MAP)

    def found_at(word: Column, place: Column) -> Column:
        ahead = F.array_join(F.slice("_words", place + 1, SPAN), " ")
        matches = F.transform(
            F.filter(F.element_at(table, word), lambda rule: F.rlike(ahead, rule["pattern"])),
            lambda rule: F.struct(
                place.alias("first"),
                (place + F.size(F.split(F.regexp_substr(ahead, rule["pattern"]), " ")) - 1).alias("last"),
                *(rule[name].alias(name) for name in ("label", "priority", "confidence", "phrase")),
            ),
        )
        return F.when(word.isin(list(by_word)), matches)

    def outside_others(found: Column, place: Column) -> Column:
        near = F.slice("_found", F.greatest(place - SPAN + 2, F.lit(1)), F.least(place + 1, F.lit(SPAN)))

        def rank(match: Column) -> Column:
            return F.struct(match["priority"], match["last"] - match["first"])

        def covered(match: Column) -> Column:
            return F.exists(near, lambda others: F.exists(others, lambda o: (o["last"] >= match["last"]) & (rank(o) > rank(match))))

        return F.filter(found, lambda match: match["phrase"] | ~F.coalesce(covered(match), F.lit(False)))

    texts = docs.select(F.col(key), words_of(F.col(text)).alias("_words"))
    matched = texts.select(key, F.size("_words").cast("long").alias("n_words"), F.transform("_words", found_at).alias("_found"))
    kept = F.flatten(F.filter(F.transform("_found", outside_others), lambda found: found.isNotNull()))
    return matched.select(key, "n_words", F.transform(kept, lambda m: m.dropFields("priority")).alias("licenses"))


def summarise_licenses(scanned: DataFrame, key: str = "doc_id") -> DataFrame:
    """Places of the phrases (their number, first and last), their labels, all labels, and the highest confidence."""
    phrases = F.filter("licenses", lambda m: m["phrase"])

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m["label"]))), ",")

    places = F.transform(phrases, lambda m: m["first"].cast("long"))
    return scanned.select(
        key,
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda m: m["confidence"])), F.lit(0.0)).alias("score"),
    )
