"""Generate synthetic training examples for the PII tagger from an unannotated corpus.

Synthetic PII is injected into real corpus lines, first with a context cue and then without one. Synthetic
places, products and numbers are injected the same way as unlabelled negatives. This teaches the tagger the
corpus's common vocabulary, the cues, and that a rare word without a cue is only PII if another mention
identifies it as such. Realistic person names and capitalised non-person entities are also injected without
any cue, so that the tagger learns their affixes and surrounding context.
"""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame

from foldgrade.llm import name_forms
from foldgrade.llm.frames import sample_documents, make_text_udf
from foldgrade.llm.pii import (
    ARROW_SPANS_TYPE,
    CUES,
    MAX_EXAMPLES,
    PII_CUES,
    SPANS_SCHEMA,
)

# Cues that also occur with no PII after them, as in "login failed" or "Hi there".
_DECOY_CUES = [cue for cue in PII_CUES if cue[-1].isalpha()]

WINDOW_WORDS = 80

# Text fragments to insert, as (text, label) pairs. The label is None for untagged text.
Mention = list[tuple[str, str | None]]


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = MAX_EXAMPLES, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``num_examples`` rows of ``text`` and ``spans``, deterministic regardless of partitioning.

    Each example is built from one line of a sampled document. Long lines are split into chunks of
    ``window_words`` words, so that any word can be sampled. Documents are reused if the corpus has fewer
    than ``num_examples``; an empty corpus returns no rows.
    """
    sampled_df = sample_documents(docs, num_examples)
    lines_expr = rf"regexp_extract_all(text, r'\S++(?:[^\S\n]++\S++){{0,{window_words - 1:d}}}+', 0)"
    seeded_df = (
        sampled_df.selectExpr("draw", f"{lines_expr} AS lines")
        .selectExpr(
            "lines",
            "row_number() OVER (ORDER BY draw) AS nth",
            "int(count(*) OVER ()) AS n",
        )
        .selectExpr("lines", f"explode(sequence(nth, {num_examples:d}, n)) AS seed")
        .selectExpr(
            "concat_ws(' ', seed, get(lines, seed % greatest(size(lines), 1))) AS text"
        )
    )
    example_type = pa.struct({"text": pa.string(), "spans": ARROW_SPANS_TYPE})
    inject_udf = make_text_udf(
        lambda texts: pa.array(map(_inject_mentions, texts.to_pylist()), example_type),
        f"text STRING, spans {SPANS_SCHEMA}",
    )
    return seeded_df.select(inject_udf("text").alias("example")).select("example.*")


def _inject_mentions(seeded_line: str) -> tuple[str, list[tuple[str, int, int]]]:
    seed, *words = seeded_line.split()
    random = Random(int(seed))
    parts: list[Mention] = [[(word, None)] for word in words]
    uncapitalised_indices = [
        i for i, word in enumerate(words) if word.isalpha() and not word[0].isupper()
    ]
    if uncapitalised_indices and random.random() < 0.25:
        parts[random.choice(uncapitalised_indices)].insert(
            0, (random.choice(_DECOY_CUES), None)
        )
    for generate_mentions in (
        random.choice(
            [_generate_person, _generate_person, _generate_account, _generate_number]
        ),
        _generate_decoy,
        random.choice([_generate_decoy, _generate_repeated_word]),
        _generate_person_in_prose,
        random.choice(
            [
                _generate_non_person_in_prose,
                _generate_non_person_in_prose,
                _generate_non_person_in_prose,
                _generate_addressee,
            ]
        ),
    ):
        for mention in generate_mentions(random):
            parts.insert(random.randint(0, len(parts)), mention)
    text, spans = "", []
    for fragment, label in (pair for mention in parts for pair in mention):
        if label:
            spans.append((label, len(text), len(text) + len(fragment)))
        text += fragment + " "
    return text.rstrip(), spans


def _generate_person(random: Random) -> list[Mention]:
    first_name = _random_word(random).title()
    last_name = _random_word(random).title()
    name = random.choice([f"{first_name} {last_name}", last_name])
    cued_name = last_name.lower() if random.random() < 0.2 else name
    mentions = _mentions(
        random,
        "name",
        cued_name,
        [cued_name, *cued_name.split(), last_name.upper(), last_name.lower()],
    )
    if random.random() < 0.3:
        local_part = name.lower().replace(" ", random.choice("._")) + random.choice(
            ["", "7", ".42"]
        )
        email = f"{local_part}@example.org"
        adjacent_mentions = [[(name, "name"), (email, None)]]
        mentions[:1] = random.choice(
            [adjacent_mentions, [[(name, "name")], [(email, None)]]]
        )
    return mentions


def _generate_person_in_prose(random: Random) -> list[Mention]:
    """Generate a full name identifiable only by its form and context, sometimes repeating the surname."""
    surname = _random_name_with_suffix(random, name_forms.SURNAME_SUFFIXES)
    full_name = f"{random.choice(name_forms.GIVEN_NAMES)} {surname}"
    cue_contexts = [(cue, "") for cue in CUES["name"]]
    contexts = random.choice(
        [name_forms.PERSON_CONTEXTS, name_forms.NEUTRAL_CONTEXTS] * 2 + [cue_contexts]
    )
    return [
        _wrap_in_context(random, contexts, full_name, "name"),
        *[[(surname, "name")]] * random.randrange(2),
    ]


def _generate_non_person_in_prose(random: Random) -> list[Mention]:
    words = [
        random.choice(
            [
                random.choice(name_forms.NON_PERSON_WORDS),
                _random_name_with_suffix(random, name_forms.NON_PERSON_SUFFIXES),
            ]
        )
        for _ in range(random.choice([1, 2, 2, 3]))
    ]
    contexts = random.choice(
        [name_forms.NON_PERSON_CONTEXTS, name_forms.NEUTRAL_CONTEXTS]
    )
    return [
        _wrap_in_context(random, contexts, " ".join(words), None),
        *[[(words[-1], None)]] * random.randrange(2),
    ]


def _generate_addressee(random: Random) -> list[Mention]:
    greetings = [(greeting, "") for greeting in name_forms.GREETINGS]
    return [
        _wrap_in_context(
            random, greetings, random.choice(name_forms.GENERIC_ADDRESSEES), None
        )
    ]


def _wrap_in_context(
    random: Random, contexts: Sequence[tuple[str, str]], entity: str, label: str | None
) -> Mention:
    prefix, suffix = random.choice(contexts)
    punctuation = "" if suffix else random.choice(["", "", ",", "."])
    return [
        pair
        for pair in ((prefix, None), (entity + punctuation, label), (suffix, None))
        if pair[0]
    ]


def _random_name_with_suffix(random: Random, suffixes: Sequence[str]) -> str:
    return (
        _random_word(random)[: random.randint(3, 5)] + random.choice(suffixes)
    ).title()


def _generate_account(random: Random) -> list[Mention]:
    handle = _random_handle(random)
    mentions = _mentions(random, "handle", handle, [handle])
    if random.random() < 0.5:
        mentions[0] = [(f"{handle}@example.org", None)]
    return mentions


def _generate_number(random: Random) -> list[Mention]:
    number = _fill_random_digits(
        random,
        random.choice(["###-##-####", "#########", "###-###-####", "##########"]),
    )
    mentions = _mentions(random, "number", number, [number, number.replace("-", "")])
    if random.random() < 0.4:
        mentions[0] = [(f"+1 {number},", None)]
    return mentions


def _generate_decoy(random: Random) -> list[Mention]:
    word = _random_word(random).title()
    template = random.choice(
        ["#", "###", "####", "#.#", "######", "#########", "####-##-##", "###-###-####"]
    )
    decoy = random.choice(
        [
            word,
            word,
            f"{word} {_random_word(random).title()}",
            _random_handle(random),
            _fill_random_digits(random, template),
        ]
    )
    mentions = _mentions(
        random,
        "other",
        decoy,
        [decoy, decoy, decoy.split()[-1], decoy.upper(), decoy.lower()],
    )
    return mentions[random.randrange(2) :]


def _generate_repeated_word(random: Random) -> list[Mention]:
    """Generate a repeated, unlabelled word, so that repetition alone isn't learned as evidence of a name."""
    word = random.choice([str.title, str.upper])(_random_word(random)) + random.choice(
        ["", "", ",", ".", "!"]
    )
    forms = random.choices(
        [word, random.choice([word, word.lower()])], k=random.randint(2, 6)
    )
    return [[(form, None)] * random.choice([1, 1, 4]) for form in forms]


def _mentions(
    random: Random, kind: str, cued_form: str, uncued_forms: list[str]
) -> list[Mention]:
    label = None if kind == "other" else kind
    forms = [cued_form, *random.choices(uncued_forms, k=random.randrange(5))]
    mentions = [
        [(form + random.choice(["", "", "", ",", "."]), label)] for form in forms
    ]
    mentions[0].insert(0, (random.choice(CUES[kind]), None))
    return mentions


def _random_word(random: Random) -> str:
    return "".join(
        random.choice("bcdfghjklmnprstvwz") + random.choice("aeiou")
        for _ in range(random.randint(3, 4))
    )


def _random_handle(random: Random) -> str:
    suffixes = [
        "",
        f"_{_random_word(random)}",
        f".{_random_word(random)}",
        _fill_random_digits(random, "##"),
    ]
    return _random_word(random) + random.choice(suffixes)


def _fill_random_digits(random: Random, template: str) -> str:
    return "".join(
        str(random.randrange(10)) if char == "#" else char for char in template
    )
