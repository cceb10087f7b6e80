"""Batch evaluation of weighted term sums, computing each common subexpression only once.

Queries overlap most in their frequent terms, which have the longest posting lists. Term sets shared by several
queries become nodes of a directed acyclic graph (DAG). Each node has one accumulator per document that sums its own
terms and its input nodes. A query is a node that combines shared nodes with its remaining terms.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import takewhile

import numpy as np

from revpulse.llm.ragged import sizes_to_offsets, owners, concat_ranges

# Each mining round adds at most one shared input per query. Any remaining terms are summed without sharing.
MINING_ROUNDS = 16

# (term id, query term frequency)
Operand = tuple[int, int]


@dataclass
class Node:
    """A DAG node that sums its operands and the earlier nodes indexed by ``inputs``."""

    operands: list[Operand]
    inputs: list[int] = field(default_factory=list)


def mine_shared_sets(
    queries: Sequence[Mapping[int, int]], costs: Sequence[int]
) -> list[Node]:
    """Return the DAG nodes in topological order, ending with the query nodes in input order.

    Each query maps terms to their frequencies, and ``costs`` holds the posting list lengths. Each round sorts operands
    by the cost saved by sharing them, then factors the queries' common prefixes into nodes.
    """
    roots = [Node(list(query.items())) for query in queries]
    shared_nodes = []
    for _ in range(MINING_ROUNDS):
        operand_counts = Counter(operand for root in roots for operand in root.operands)
        if max(operand_counts.values(), default=0) < 2:
            break
        sort_keys = {
            operand: ((1 - count) * costs[operand[0]], operand)
            for operand, count in operand_counts.items()
        }
        for root in roots:
            root.operands.sort(key=sort_keys.get)
        _factor_out_prefixes(roots, shared_nodes)
    return shared_nodes + roots


def _factor_out_prefixes(roots: list[Node], shared_nodes: list[Node]) -> None:
    """Add a node wherever queries diverge after a common prefix, and rewrite each query to use its longest prefix."""
    stack: list[tuple[list[Node], int, list[int]]] = [(roots, 0, [])]
    while stack:
        members, depth, prefix_inputs = stack.pop()
        by_next_operand: dict[tuple[Operand, ...], list[Node]] = defaultdict(list)
        for member in members:
            by_next_operand[tuple(member.operands[depth : depth + 1])].append(member)
        for next_operand, group in by_next_operand.items():
            if next_operand and len(group) > 1:
                columns = zip(
                    *(member.operands[depth:] for member in group), strict=False
                )
                common_prefix = [
                    column[0]
                    for column in takewhile(
                        lambda column: len(set(column)) == 1, columns
                    )
                ]
                shared_nodes.append(Node(common_prefix, prefix_inputs))
                stack.append(
                    (group, depth + len(common_prefix), [len(shared_nodes) - 1])
                )
            else:
                for member in group:
                    member.operands, member.inputs = (
                        member.operands[depth:],
                        member.inputs + prefix_inputs,
                    )


class SharingGraph:
    """The DAG from :func:`mine_shared_sets`, stored as arrays for vectorized evaluation over a batch of documents."""

    def __init__(
        self, queries: Sequence[Mapping[int, int]], costs: Sequence[int]
    ) -> None:
        nodes = mine_shared_sets(queries, costs)
        self.queries = len(queries)
        self.nodes = len(nodes)
        self._vocabulary_size = len(costs)
        operands = np.array(
            [operand for node in nodes for operand in node.operands], np.int64
        ).reshape(-1, 2)
        self.terms, self._repeats = operands.T.copy()
        self._node_of_operand = owners(
            np.array([len(node.operands) for node in nodes], np.int64)
        )
        self._waves = _schedule_edge_batches(nodes)

    def evaluate(
        self,
        terms: np.ndarray,
        doc_indices: np.ndarray,
        values: np.ndarray,
        num_docs: int,
    ) -> np.ndarray:
        """Return the query-by-document matrix of weighted sums, given one integer value per (term, document) pair."""
        term_order = np.argsort(terms)
        posting_counts = np.bincount(terms, minlength=self._vocabulary_size)
        postings_per_operand = posting_counts[self.terms]
        postings = term_order[
            concat_ranges(
                sizes_to_offsets(posting_counts)[self.terms], postings_per_operand
            )
        ]
        accumulators = np.zeros((self.nodes, num_docs), np.int64)
        flat_indices = (
            np.repeat(self._node_of_operand * num_docs, postings_per_operand)
            + doc_indices[postings]
        )
        np.add.at(
            accumulators.ravel(),
            flat_indices,
            np.repeat(self._repeats, postings_per_operand) * values[postings],
        )
        for targets, sources in self._waves:
            accumulators[targets] += accumulators[sources]
        return accumulators[self.nodes - self.queries :]


def _schedule_edge_batches(nodes: list[Node]) -> list[np.ndarray]:
    """Group edges into (targets, sources) batches in dependency order, with no duplicate targets within a batch."""
    heights: list[int] = []
    batches: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
    for node_index, node in enumerate(nodes):
        heights.append(1 + max((heights[source] for source in node.inputs), default=0))
        for input_index, source in enumerate(node.inputs):
            batches[heights[node_index], input_index].append((node_index, source))
    return [np.array(batches[key]).T for key in sorted(batches)]
