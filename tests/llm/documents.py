"""Small document tables for tests. All texts are synthetic."""

import random

LONG_TEXT = " ".join(f"w{i}" + "\n" * (i % 9 == 0) for i in range(60_000))

# Nulls, blanks, duplicate rows and IDs, extreme IDs, several Unicode scripts and a very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n "),
    (4, "!!! ???"),
    (5, "one"),
    (6, "the same row comes twice in this table"),
    (6, "the same row comes twice in this table"),
    (7, "one id has this text"),
    (7, "and the same id has another"),
    (None, "a row without an id"),
    (None, None),
    (-(2**63), "Ünïcödé 😀 漢字かな é ß\x00İ"),
    (2**63 - 1, LONG_TEXT),
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key set_key size items score label draw rank count numbers coverage item_id token_ids "
    "secrets signatures n_lines col a.b"
).split()


def table(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` rows."""
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def numbered(spark, texts):
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return table(spark, enumerate(texts))


def with_conflicting_columns(docs):
    """Add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 5_000
) -> list[str]:
    """Generate random words, about a third of which are English stop words."""
    stop_words = ("the", "of", "and", "a", "is", "to")
    return [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else f"w{rng.randrange(vocab_size)}"
        )
        for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of the words with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return words


def families(seed: int) -> list[str]:
    """Generate near-duplicate texts: small clusters, a chain of edits and one large cluster.

    About half of the small clusters share a boilerplate footer.
    """
    rng, texts = random.Random(seed), []
    footer = generate_words(rng, 25)
    for _ in range(25):
        original = generate_words(rng, rng.choice([3, 12, 60, 200])) + footer * (
            rng.random() < 0.5
        )
        texts += [
            apply_random_edits(rng, original, rng.randrange(4))
            for _ in range(rng.randrange(1, 6))
        ]
    chain_words = generate_words(rng, 120)
    for _ in range(20):
        texts.append(chain_words := apply_random_edits(rng, chain_words, 2))
    large_cluster_base = generate_words(rng, 90)
    texts += [
        apply_random_edits(rng, large_cluster_base, rng.randrange(6)) for _ in range(90)
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def brute_force_similar_pairs(sets: dict, threshold_percent: int) -> dict:
    """Return the Jaccard similarity of each pair of sets that meets a threshold, by brute force."""
    non_empty_sets = sorted((key, items) for key, items in sets.items() if items)
    pairs = {}
    for index, (key, items) in enumerate(non_empty_sets):
        for other_key, other_items in non_empty_sets[index + 1 :]:
            if 100 * min(len(items), len(other_items)) >= threshold_percent * max(
                len(items), len(other_items)
            ):
                intersection_size = len(items & other_items)
                union_size = len(items) + len(other_items) - intersection_size
                if 100 * intersection_size >= threshold_percent * union_size:
                    pairs[key, other_key] = intersection_size / union_size
    return pairs


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
