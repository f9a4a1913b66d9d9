"""Test the tagger on hand-written passages that use no training template. All people are fictional."""

import re

import pyarrow as pa

# Names are in square brackets.
PASSAGES = (
    "Contact: [Peter Miller]",
    "Miss [Emma Stonebridge] called twice before noon.",
    "Dear Customer, your parcel left the Central Depot on Tuesday.",
    "Hi Everyone, the Quarterly Review moves to the Blue Room.",
    "After the storm [Laura Jensen] rebuilt the barn, and by spring [Jensen] was selling eggs again.",
    "The minutes were taken by [Tobias Lindqvist] and approved without changes.",
    "Nobody expected [Maria Fernandez] to win the regional final.",
    "Invoices go to Accounts Payable, not to [David Kowalski].",
    "Yesterday [Priya Raman] explained how Continuous Integration works.",
    "We drove from Salt Lake to Grand Junction in one night.",
    "The flat above the bakery belongs to [Sofia Petrova], a retired judge.",
    "[Daniel Hoffmann] signed the lease. The landlord never met [Hoffmann] in person.",
    "Install Visual Editor before opening the Network Settings.",
    "Her brother [Kwame Mensah] keeps bees.",
    "The keynote by [Anna Rossellini] ran long, so lunch was late.",
    "Please forward the scans to Dr. [Okafor]; [Okafor] needs them today.",
    "The National Gallery reopens in March with Modern Sculpture.",
    "A witness, [Thomas Whitley], saw the van leave at six.",
    "When [Marianne Dubois] resigned, the board met at once.",
    "Terms and Conditions apply to every Premium Subscription.",
    "Coach [Martin Alvarez] benched both strikers.",
    "The patient, [Helen Carver], was discharged on Friday.",
    "Flights between Buenos Aires and Cape Town resume next week.",
    "I lent my ladder to [Yusuf Demir] and never saw it again.",
)


def precision_and_recall(tagger):
    """Return word-level precision and recall for names. A word is detected if a ``name`` span covers it."""
    expected, predicted = set(), set()
    texts = [re.sub(r"[][]", "", passage) for passage in PASSAGES]
    for index, (passage, spans) in enumerate(
        zip(PASSAGES, tagger.spans(pa.array(texts)).to_pylist())
    ):
        annotations = enumerate(re.finditer(r"\[.*?\]", passage))
        gold_spans = [
            range(match.start() - 2 * i, match.end() - 2 * i - 2)
            for i, match in annotations
        ]
        tagged_spans = [
            range(span["start"], span["end"])
            for span in spans
            if span["kind"] == "name"
        ]
        word_starts = [word.start() for word in re.finditer(r"\w+", texts[index])]
        expected |= {
            (index, start)
            for start in word_starts
            if any(start in span for span in gold_spans)
        }
        predicted |= {
            (index, start)
            for start in word_starts
            if any(start in span for span in tagged_spans)
        }
    return len(expected & predicted) / max(len(predicted), 1), len(
        expected & predicted
    ) / len(expected)


def test_detects_names_without_context_cues(tagger):
    precision, recall = precision_and_recall(tagger)
    print(f"precision {precision:.2f}, recall {recall:.2f}")
    assert precision >= 0.85 and recall >= 0.6


def test_generic_greetings_are_not_tagged_as_names(tagger):
    greetings = [
        "Dear Customer, it is done",
        "Hi Everyone, it is done",
        "Hello Team, it is done",
    ]
    assert tagger.spans(pa.array(greetings)).to_pylist() == [[], [], []]
