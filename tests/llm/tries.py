"""Reference trie built from fully materialized conversations, used to verify the library's trie."""

from collections import defaultdict
from hashlib import sha256


def rebuild_conversations(rows, branches=()) -> dict[int, tuple]:
    """Return each conversation's (role, text) turns from (conv_id, turn, role, text) rows."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn, role or "", text or "")
            )
    original = {
        key: tuple(turn[2:] for turn in sorted(turns))
        for key, turns in turns_by_conv.items()
    }
    return original | {
        conv_id: original.get(base_id, ())[:prefix_len]
        + original.get(conv_id, ())[prefix_len:]
        for conv_id, base_id, prefix_len in branches
    }


def expected_trie_rows(conversations: dict[int, tuple]) -> list[tuple]:
    node_ids, nodes = {}, []
    for conv_id, turns in sorted(conversations.items()):
        node = None
        for depth, turn in enumerate([("", ""), *turns]):
            parent = node
            node = node_ids.setdefault((node, turn), len(node_ids))
            if node == len(nodes):
                attrs = {"parent": parent, "depth": depth, "chars": len(turn[1])}
                nodes.append(attrs | {"members": [], "ends": [], "children": []})
                if depth:
                    nodes[parent]["children"].append(nodes[node])
            nodes[node]["members"].append(conv_id)
        nodes[node]["ends"].append(str(conv_id))
    rows = []
    for node in reversed(nodes):
        children, members = node["children"], node["members"]
        node["leaves"] = sum(child["leaves"] for child in children) or 1
        node["saved"] = (len(members) - 1) * node["chars"] + sum(
            c["saved"] for c in children
        )
        parent = nodes[node["parent"]]["members"][0] if node["depth"] else None
        stats = len(members), len(children), node["leaves"], node["saved"]
        digest = sha256(",".join(node["ends"]).encode()).hexdigest()
        rows.append((members[0], node["depth"], parent, *stats, digest))
    return sorted(rows)
