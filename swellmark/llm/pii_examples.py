"""Synthetic labelled sentences for bootstrapping the PII tagger.

All names, numbers and addresses are generated from the patterns below. The tagger uses only word shapes
and a few cue words, so random letters train it as well as real names would. Add your own annotated rows
to cover the formats in your corpus.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from swellmark.llm.batches import SPANS, Span

# Pattern syntax: # is a digit, ~ a lowercase word, ^ an uppercase letter, <a|b> a choice, and {...} the labelled span.
PII_PATTERNS = {
    "person_name": (
        "<Mr|Mrs|Ms|Dr|Prof|Sra><.|> {^~< ^~|| ^. ^~| ^~-^~>}",
        "<Dear|Hello|Regards,|Signed:|Author:|Patient:|customer> {^~< ^~| ^~|>}",
        "<my name is|My name is|Name:|name:|mein Name ist> {^~< ^~| ^~|>}",
    ),
    "street_address": (
        "{<#|##|###|####> ^~< ^~||> <Street|Avenue|Road|Lane|Drive|Ave>}",
    ),
    "email_address": (
        "{~<|.~|.##|_~|##>@~<|#|.~|#.~>.<com|org|~>}",
        "{~<|.~|##>< [at] |[at]| (at) >~< [dot] |[dot]| (dot) |.><com|org>}",
        "{~<|.~|##> at ~ dot <com|org>}",
    ),
    "phone_number": (
        "<||call |Phone: >{<(###) ###-####|###-###-####|###.###.####|+# (###) ###-####|+## ## #### ####>}",
        "<call|Phone:|phone|Tel.|Tel:|fax> {<###-####|### ### ####|#### ######|##########|## ## ## ## ##>}",
    ),
    "social_security_number": ("<|SSN |SSN: >{###-##-####}",),
    "card_number": (
        "{<################|################|#### #### #### ####|####-####-####-####>}",
    ),
}
# Hard negatives: values that resemble PII, including some that only an exact check can distinguish from it.
NON_PII_PATTERNS = (
    "<#|##|###|####|######|##########|#### ####|### ### ###|## ## ## ##>",
    "<####-##-##|##/##/####|##:##|####-####|###-###|##-##|#,###,###|$##.##|##%|(####)|(###)|+##>",
    "<Version|version|^^ ^^-^^> <#|#.#|#.##.#>",
    "<#|##|###>.<#|##|###>.<#|##|###>.<#|##|###>",
    "<^~|^~ ^~|^~ ^~ ^~|^^^ ^~|^^^ ^~ ^~ ^~|^^ ^^^^ ^^^|^|## ^~|#### ^~ ^~>",
    "<~-~|~'~|~_~|~/~|~.~|~.com|www.~.org|https://~.com/~|@~|(~)|[~]|~ @ ~|~ - ~>",
    '<~=#~##~#|~ = "##~#~"|^^^^#^^##^|~: ~|~: ^~|~$$$|~%%%|~&&&|~***>',
    "<at|At|dot|name|Name|call|Call|phone|street|road|dear|Hello|hi|Hi|miss|Miss|net|author|Tel|Dr|ms>",
    "<at|dot|call|street|net|name>. ^~",
    "<^~ ^~ ^~ ^~ ^~ ^~ ^~ ^~ ^~|^o ^e ^a ^o ^e ^a ^o ^e ^a>",
    "<~. ^. ^~|~. ^. ^~. ^~|~ ^. ^~,|~. ^~. ^~>",
    "~ <at|at ~ ~|at ~ at ~|at, ~|at ~. ^~|at at at at at at at at>",
)


def generate_training_examples(
    spark: SparkSession, n_rows: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate sentences with labelled ``spans``; one third are negative examples with no PII."""
    rng = random.Random(seed)
    texts, spans = zip(
        *(_generate_sentence(rng, personal=i % 3 > 0) for i in range(n_rows))
    )
    return spark.createDataFrame(
        pa.table({"text": texts, "spans": pa.array(spans, SPANS)})
    )


def _generate_sentence(rng: random.Random, personal: bool) -> tuple[str, list[Span]]:
    prefix = _generate_filler(rng)
    suffix = _generate_filler(rng).rstrip()
    prefix = prefix[:1].upper() + prefix[1:]
    if not personal:
        return prefix + suffix + rng.choice(["", "."]), []
    text, spans = prefix, []
    for kind in rng.choices(list(PII_PATTERNS), k=rng.choice([1, 1, 1, 2])):
        cue, value, _ = re.split(
            "[{}]", _fill_pattern(rng, rng.choice(PII_PATTERNS[kind]))
        )
        spans.append(Span(kind, len(text + cue), len(text + cue + value)))
        text += f"{cue}{value} "
    ending = rng.choice(
        [
            "",
            ".",
            _fill_pattern(rng, "<||,| ##.###.#.##> ~ ") + suffix,
            _fill_pattern(rng, "<.|.|> ^~ ") + suffix,
        ]
    )
    return text.rstrip() + ending, spans


def _generate_filler(rng: random.Random) -> str:
    n_parts = rng.randrange(9)
    patterns = [
        rng.choice(NON_PII_PATTERNS) if rng.random() < 0.3 else "<~|~|~|~|~,|~. ^~>"
        for _ in range(n_parts)
    ]
    # Occasionally repeat a word shape to mimic headings, tables or spam.
    expanded = [
        variant
        for pattern in patterns
        for variant in [_sample_alternatives(rng, pattern)]
        * rng.choices([1, 8], [25, 1])[0]
    ]
    return "".join(
        _fill_pattern(rng, pattern) + rng.choices([" ", " | "], [20, 1])[0]
        for pattern in expanded
    )


def _sample_alternatives(rng: random.Random, pattern: str) -> str:
    return re.sub("<(.*?)>", lambda match: rng.choice(match[1].split("|")), pattern)


def _fill_pattern(rng: random.Random, pattern: str) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 8)))
        return rng.choice(string.digits if match[0] == "#" else string.ascii_uppercase)

    return re.sub("[#~^]", fill_placeholder, _sample_alternatives(rng, pattern))
