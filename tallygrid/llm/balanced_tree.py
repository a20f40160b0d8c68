"""An ordered set backed by an AVL tree, used to find the best-fit bin in logarithmic time."""

from __future__ import annotations

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: _Node | None
    key: Any
    right: _Node | None
    height: int


class BalancedTree:
    """An AVL tree of comparable keys that supports popping the smallest key at or above a lower bound."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: Any) -> None:
        self._root = _insert(self._root, key)

    def pop_at_least(self, lower_bound: Any) -> Any | None:
        """Remove and return the smallest key >= ``lower_bound``, or None if there is no such key."""
        self._root, key = _pop_successor(self._root, lower_bound)
        return key

    def pop_largest(self) -> Any:
        """Remove and return the largest key. The tree must not be empty."""
        node = self._root
        while node.right is not None:
            node = node.right
        return self.pop_at_least(node.key)


def _insert(node: _Node | None, key: Any) -> _Node:
    if node is None:
        return _joined(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _pop_successor(
    node: _Node | None, lower_bound: Any
) -> tuple[_Node | None, Any | None]:
    if node is None:
        return None, None
    if node.key < lower_bound:
        right, popped_key = _pop_successor(node.right, lower_bound)
        return _rebalance(node.left, node.key, right), popped_key
    left, popped_key = _pop_successor(node.left, lower_bound)
    if popped_key is not None:
        return _rebalance(left, node.key, node.right), popped_key
    right, successor = _pop_successor(node.right, node.key)
    return (left if successor is None else _rebalance(left, successor, right)), node.key


def _rebalance(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    """Join two trees whose heights differ by at most two, rotating if they differ by two."""
    if _height(left) > _height(right) + 1:
        outer, child_key, inner, _ = left
        if _height(inner) > _height(outer):
            return _joined(
                _joined(outer, child_key, inner.left),
                inner.key,
                _joined(inner.right, key, right),
            )
        return _joined(outer, child_key, _joined(inner, key, right))
    if _height(right) > _height(left) + 1:
        inner, child_key, outer, _ = right
        if _height(inner) > _height(outer):
            return _joined(
                _joined(left, key, inner.left),
                inner.key,
                _joined(inner.right, child_key, outer),
            )
        return _joined(_joined(left, key, inner), child_key, outer)
    return _joined(left, key, right)


def _joined(left: _Node | None, key: Any, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return 0 if node is None else node.height
