"""Recognising licences sentence by sentence, with built-ins only and without a shuffle.

A text is cut into sentences, and each normalised sentence is mapped to the identifiers of the known
licence sentences that it matches. Ordered rules then look for sequences of identifiers, and each
rule uses up the sentences that it matches (German, Manabe and Inoue, "A sentence-matching method
for automatic license identification of source code files", 2010). So a licence that is merely
mentioned, or whose clauses are out of order, is not taken for granted.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from starsift.llm.licence_rules import CATEGORIES, RULEBOOK, Rule, Rulebook
from starsift.llm.tables import pack_row, unpack_row

# Stands for any other sentence, so that no rule matches across it.
_UNMATCHED_SENTENCE_ID = "_"
# Notices are often wrapped, so a line break ends a sentence only at a blank line or before a word
# that opens a notice. A full stop before a number, as in "v. 2.0", ends none.
_SENTENCE_END = (
    r"[.!?][\"')\]]*+\s++(?!\d)"
    r"|\n[^\w\n]*+(?=\n|Copyright|Licen[sc]ed? ?(?::|under)|Released|SPDX|This |All rights)"
)
_TAG_LINE = r"(?:SPDX-License-Identifier|Licen[sc]e):.*"


def _contains_any(lowered: Column, keywords: Sequence[str]) -> Column:
    return reduce(or_, map(lowered.contains, keywords))


def _normalize_sentence(sentence: Column) -> Column:
    """Lower-case words between single blanks, free of comment marks, quotes and line breaks."""
    lowered = replace(lower(sentence), lit("licenc"), lit("licens"))
    undotted = regexp_replace(lowered, r"(?<!\d)\.|\.(?!\d)", " ")
    return regexp_replace(concat(lit(" "), undotted, lit(" ")), r"[^\p{L}\d.+]+", " ")


def _match_sentence_ids(sentence: Column, rulebook: Rulebook) -> Column:
    """The sentence's identifiers between blanks; null for one without a word, like a list mark."""
    matches = (
        when(sentence.rlike(known), name) for name, known in rulebook.sentences.items()
    )
    names = when(_contains_any(sentence, rulebook.keywords), concat_ws(" ", *matches))
    return when(sentence.rlike(r"\p{L}{3}"), coalesce(names, lit("")))


def _match_licences(sequence: Column, rules: Sequence[Rule]) -> Column:
    """Rewrite each rule's sentences to ``=licence`` in turn, and list those in the text's order."""
    for licence, _, sentences, fallback in rules:
        pattern = rf"(?<!\S)\Q{sentences}\E(?!\S)"
        pattern = f"^(?!.*=).*?{pattern}" if fallback else pattern
        sequence = regexp_replace(sequence, pattern, f"={licence}")
    return array_distinct(regexp_extract_all(sequence, lit(r"=(\S+)")))


def scan_licences(documents: DataFrame, rulebook: Rulebook = RULEBOOK) -> DataFrame:
    """The documents with the licences that their whole ``text`` states.

    Adds ``licences``, SPDX identifiers in the order of the text; ``licence_category``, the most
    restrictive of their categories; and ``licence_sentences``, the identifiers that were found. A
    grant that fits no rule is ``LicenseRef-Unknown``, and "all rights reserved" without a grant is
    ``LicenseRef-Proprietary``.

    A text that is null, empty or silent on the matter has empty lists and a null category. Every
    row is judged alone, so repeated rows stay and agree, and no id is needed. Columns of the three
    names are replaced, and all others stay.
    """
    # Most texts have no keyword and are never split. The lambda lower-cases a text only once.
    has_keyword = exists(
        array(lower("text")), lambda low: _contains_any(low, rulebook.keywords)
    )
    tags_ended = regexp_replace("text", _TAG_LINE, "$0\n\n")
    sentences = when(has_keyword, split(tags_ended, _SENTENCE_END)).otherwise(array())
    names = transform(
        transform(sentences, _normalize_sentence),
        lambda s: _match_sentence_ids(s, rulebook),
    )
    names = transform(
        names, lambda name: when(name == "", _UNMATCHED_SENTENCE_ID).otherwise(name)
    )
    sequence = regexp_replace(
        array_join(names, " "),
        f"{_UNMATCHED_SENTENCE_ID}[ {_UNMATCHED_SENTENCE_ID}]*{_UNMATCHED_SENTENCE_ID}",
        _UNMATCHED_SENTENCE_ID,
    )
    scanned = documents.select(pack_row(), sequence.alias("sequence"))
    scanned = scanned.withColumn(
        "found", _match_licences(col("sequence"), rulebook.rules)
    )

    def applies(category: str) -> Column:
        members = [rule.licence for rule in rulebook.rules if rule.category == category]
        return when(
            arrays_overlap("found", lit(members).cast("array<string>")), category
        )

    results = {
        "licences": col("found"),
        "licence_category": coalesce(*map(applies, reversed(CATEGORIES))),
        "licence_sentences": regexp_extract_all(
            "sequence", lit(rf"([^ {_UNMATCHED_SENTENCE_ID}]\S*)")
        ),
    }
    return unpack_row(scanned, results)
