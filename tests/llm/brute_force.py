"""Brute-force reference implementations of the corpus operators, operating on lists of rows."""

import hashlib
import re
import string
from collections import defaultdict

import xxhash

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def id_order(doc_id):
    return doc_id is None, doc_id


def simhash(text, size=3):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [
        " ".join(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, has_edge):
    """Map each node to the set of nodes in its connected component."""
    groups = []
    for node in set(nodes):
        adjacent = [
            group for group in groups if any(has_edge(node, other) for other in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            frozenset([node]).union(*adjacent)
        ]
    return {node: group for group in groups for node in group}


def near_duplicate_groups(docs):
    hashes = [(doc["doc_id"], simhash(doc["text"])) for doc in docs]
    groups = connected_components(
        [bits for _, bits in hashes], lambda a, b: (a ^ b).bit_count() <= 2
    )
    return [
        (
            doc_id,
            bits,
            min(
                (
                    other_id
                    for other_id, other_bits in hashes
                    if other_bits in groups[bits]
                ),
                key=id_order,
            ),
        )
        for doc_id, bits in hashes
    ]


def find_contamination(text, items):
    """Return the number of contaminated words and the IDs of the matching benchmark items."""
    doc_words = words(text)
    matched_positions = set()
    matched_ids = set()
    for item in items:
        item_words = words(item["text"])
        size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item["item_id"])
    return len(matched_positions), matched_ids - {None}


def dedup_lines(docs):
    """Return each text after cross-document line deduplication. Input order decides which document keeps a line."""
    owners, texts = {}, []
    for doc in docs:
        keyed_lines = [
            (line, line.strip(" \t\n\v\f\r").translate(ASCII_LOWERCASE_TABLE))
            for line in (doc["text"] or "").split("\n")
        ]
        retained_lines = [
            line
            for line, key in keyed_lines
            if len(key) < 10 or owners.setdefault(key, doc["doc_id"]) == doc["doc_id"]
        ]
        texts.append(doc["text"] and "\n".join(retained_lines))
    return texts


def min_bin_count(lengths, capacity):
    """Return the optimal bin count by tracking the minimum (bin count, last bin load) for every subset."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(lengths)):
        states = (
            (*best[subset ^ 1 << index], length)
            for index, length in enumerate(lengths)
            if subset >> index & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in states
            )
        )
    return best[-1][0]


def chained_hash(*parts):
    """Compute Spark's ``xxhash64`` over strings and bigints."""
    value = 42
    for part in parts:
        data = (
            part.encode()
            if isinstance(part, str)
            else part.to_bytes(8, "little", signed=True)
        )
        value = xxhash.xxh64_intdigest(data, value)
    return value - (value >> 63 << 64)


def closed_syncmers(words, k, s):
    for start in range(len(words) - k + 1):
        smer_hashes = [
            chained_hash(*words[start + offset : start + offset + s])
            for offset in range(k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            yield start


def anchors(text):
    """Return the position and 32-bit hash of each anchor, using word-level closed syncmers with k=5 and s=2."""
    tokens = re.findall(r"\S+", text.lower(), re.ASCII)
    syncmers = {
        i: [chained_hash(*tokens[i + n : i + n + 2]) for n in (0, 2, 3)]
        for i in closed_syncmers(tokens, 5, 2)
    }
    return [
        (i, chained_hash(*parts) >> 32 & 0xFFFFFFFF)
        for i, parts in (syncmers or dict(enumerate(zip(tokens)))).items()
    ]


def fingerprint(text):
    return " ".join(
        f"{position << 32 | anchor_hash:x}" for position, anchor_hash in anchors(text)
    )


def likeness(*texts):
    left, right = (
        {bits for _, bits in entries}
        | {
            (a, b, pos_b - pos_a)
            for (pos_a, a), (pos_b, b) in zip(entries, entries[1:])
        }
        for entries in map(anchors, texts)
    )
    return len(left & right) / len(left | right) if left or right else 1.0


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc):
    fields = (doc[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def merkle_tree(hashes, fanout):
    """Return the root hash and each leaf's proof: its concatenated left and right sibling hashes at every level."""
    proofs, level = [[] for _ in hashes], 0
    while len(hashes) > 1:
        groups = [
            hashes[start : start + fanout] for start in range(0, len(hashes), fanout)
        ]
        for position, proof in enumerate(proofs):
            group_index, offset = divmod(position // fanout**level, fanout)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        hashes, level = [sha256(*group) for group in groups], level + 1
    return hashes[0] if hashes else None, proofs


def manifest(docs, fanout=16):
    """Return the Merkle root and a (document, subroot, proof) tuple for each document."""
    sources = sorted(
        {doc["source"] for doc in docs},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    docs = sorted(docs, key=lambda doc: (id_order(doc["doc_id"]), leaf(doc)))
    source_groups = [
        [doc for doc in docs if doc["source"] == source] for source in sources
    ]
    trees = [
        merkle_tree(list(map(leaf, source_docs)), fanout)
        for source_docs in source_groups
    ]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in trees], fanout)
    return root, [
        (doc, subroot, proof + subroot_proof)
        for source_docs, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs
        )
        for doc, proof in zip(source_docs, proofs)
    ]


def compute_merkle_root(node, proof):
    for left_siblings, right_siblings in proof:
        node = sha256(left_siblings, node, right_siblings)
    return node


def is_one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    mismatch_index = next(
        (n for n, (char_a, char_b) in enumerate(zip(a, b)) if char_a != char_b),
        min(len(a), len(b)),
    )
    return (
        a[mismatch_index + (len(a) >= len(b)) :]
        == b[mismatch_index + (len(b) >= len(a)) :]
    )


def variants(counts, min_ratio=10):
    """Find spelling variants by direct comparison and return (word, form, root, n, n_near, form_n) rows."""

    def get_blocking_keys(word):
        # In a word of seven or more letters, a single edit preserves either the first three or the last three.
        return {
            ("head", word[:3]),
            ("tail", word[-3:]),
            *(["short"] if len(word) < 8 else []),
        }

    blocks = defaultdict(set)
    for word in counts:
        for key in get_blocking_keys(word):
            blocks[key].add(word)
    neighbors = {
        w: {
            other
            for key in get_blocking_keys(w)
            for other in blocks[key]
            if is_one_edit_apart(w, other)
        }
        for w in counts
    }
    top_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= min_ratio * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbors[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]
