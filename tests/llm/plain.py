"""In-memory reference implementations of tries and Merkle trees, used to verify the operators."""

from collections import defaultdict
from itertools import batched

from tests.llm.corpora import sha256


def reference_trie(conversations):
    """Return each trie node's minimum member key, depth, parent key, counts and digest."""
    keys_by_prefix = defaultdict(list)
    for key, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            keys_by_prefix[tuple(turns[:depth])].append(key)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    bytes_saved = defaultdict(int)
    nodes = []
    for prefix in sorted(keys_by_prefix, key=len, reverse=True):
        keys, parent = keys_by_prefix[prefix], prefix[:-1]
        n_leaves = leaf_counts[prefix] or 1
        n_bytes_saved = bytes_saved[prefix] + (len(keys) - 1) * len(
            prefix[-1][1].encode() if prefix else ""
        )
        terminal_keys = ",".join(
            str(key) for key in keys if len(conversations[key]) == len(prefix)
        )
        counts = len(keys), child_counts[prefix], n_leaves, n_bytes_saved
        parent_key = keys_by_prefix[parent][0] if prefix else None
        nodes.append((keys[0], len(prefix), parent_key, *counts, sha256(terminal_keys)))
        child_counts[parent] += 1
        leaf_counts[parent] += n_leaves
        bytes_saved[parent] += n_bytes_saved
    return sorted(nodes)


def plain_leaf(values):
    length_prefixed = (
        "-" if value is None else f"{len(str(value).encode())}:{value}"
        for value in values
    )
    return sha256("".join(length_prefixed))


def reference_merkle_tree(digests, fanout):
    """Return the Merkle root and each digest's proof: its left and right siblings at each level."""
    proofs, leaves_per_node = [[] for _ in digests], 1
    while len(digests) > 1:
        groups = list(map(list, batched(digests, fanout)))
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fanout)
            proof.append(
                (groups[group_index][:offset], groups[group_index][offset + 1 :])
            )
        digests, leaves_per_node = [
            sha256("".join(group)) for group in groups
        ], leaves_per_node * fanout
    return digests[0], proofs


def reference_proofs(docs, fanout=16):
    """Return (key, leaf, subroot, root, proof) for each row of the form (key, group, ...)."""

    def nulls_first(value):
        return value is not None, value.encode() if isinstance(value, str) else value

    groups = defaultdict(list)
    for doc in sorted(
        docs, key=lambda doc: (*map(nulls_first, doc[1::-1]), plain_leaf(doc))
    ):
        groups[doc[1]].append(doc)
    subtrees = [
        reference_merkle_tree(list(map(plain_leaf, group)), fanout)
        for group in groups.values()
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (doc[0], plain_leaf(doc), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups.values(), subtrees, subroot_proofs
        )
        for doc, proof in zip(group, proofs)
    ]


def reference_root_from_proof(digest, proof):
    for left_siblings, right_siblings in proof:
        digest = sha256("".join([*left_siblings, digest, *right_siblings]))
    return digest
