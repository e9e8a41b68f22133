import random

import pyarrow as pa
import pytest

from dishlake.llm import toxicity
from dishlake.llm.lexicon import Lexicon, Term
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    labels,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import collect_rows


def distances_to_prefixes(term, word):
    row = list(range(len(word) + 1))
    for i, term_char in enumerate(term, 1):
        prev_row, row = row, [i]
        for j, word_char in enumerate(word):
            row.append(
                min(
                    prev_row[j] + (term_char != word_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def test_lexicon_automata_match_reference_edit_distance():
    rng = random.Random(0)

    def random_word(max_length):
        return "".join(rng.choices("abé", k=rng.randint(1, max_length)))

    terms = {
        Term(random_word(6), rng.randrange(3), rng.random() < 0.3) for _ in range(40)
    }
    words = sorted({random_word(10) for _ in range(400)})
    expected = set()
    for term in terms:
        for index, word in enumerate(words):
            *prefix_distances, full_distance = distances_to_prefixes(term.text, word)
            if (
                edits := min(prefix_distances) if term.is_stem else full_distance
            ) <= term.edits:
                expected.add((term, index, edits))
    matches = Lexicon(terms).matches(pa.array(words))
    assert {
        (term, *match)
        for term, indices, edits in matches
        for match in zip(indices, edits)
    } == expected


# The insults are synthetic test data.
@pytest.mark.parametrize(
    "text, is_toxic",
    [
        ("What an idiot.", True),
        ("you are an ID1OT", True),
        ("you st*pid thing", True),
        ("utterly wrthles work", True),
        ('"Fine", you idiot, "go"', True),
        ('The note read "you are an idiot" in red ink.', False),
        ("Elle a répondu « quel idiot » hier.", False),
        ("> you stupid idiot\nPlease do not post that.", False),
        ("The word idiot comes from Greek.", False),
        ("An idiom is a turn of phrase.", False),
        ("", False),
    ],
)
def test_context_separates_abuse_from_quotation(text, is_toxic):
    model = toxicity.ToxicityModel(
        Lexicon(list(map(Term.of, ["idiot", "stupid", "worthless"]))), ["idiom"]
    )
    single_score = model.probabilities(pa.array([text]))[0]
    assert (single_score >= toxicity.THRESHOLD) == is_toxic
    assert model.probabilities(pa.array(['he said "', text, '" you idiot']))[
        1
    ] == pytest.approx(single_score)


def test_learned_lexicon_flags_misspellings_but_not_similar_benign_words(spark):
    # The abusive words are invented for the test.
    endings = [
        f"grumblor zarg{'aeiou'[n % 5]}" if n % 4 == 0 else "grumbler"
        for n in range(120)
    ]
    train_rows = [
        (100 + n, f"{generate_text(n, 60)} {ending}")
        for n, ending in enumerate(endings)
    ]
    toxic_rows = [(300, "a grumb1or and a grmblor"), (301, "zargy zargish")]
    toxic_rows += [(302, generate_text(1, 9_000) + " grumblor zarga" * 40)]
    docs = documents(
        spark,
        train_rows
        + toxic_rows
        + [(303, "a grumbler and a grumbler")]
        + generate_edge_case_rows(),
    )
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in train_rows] + [
        (None, 1),
        (1, None),
        (2, 0),
    ]
    model = toxicity.fit_toxicity(docs, labels(spark, "toxic", label_rows))

    scored = collect_rows(toxicity.score_toxicity(docs, model))
    flagged = {doc_id for doc_id, _, predicted in scored if predicted}
    assert flagged == {300, 301, 302, *range(100, 220, 4)}
    filtered = collect_rows(toxicity.drop_toxic(docs, model))
    assert len(filtered) == len(scored) - len(flagged) and all(
        list(row[3:]) == CONFLICTING_COLUMNS for row in filtered
    )


def test_fit_without_labels_uses_only_provided_terms(spark):
    docs = documents(spark, [(1, "zargish"), (2, "plain")])
    model = toxicity.fit_toxicity(docs, labels(spark, "toxic", []), terms=["zarg*"])
    assert [row[0] for row in collect_rows(toxicity.drop_toxic(docs, model))] == [2]
