"""An immutable AVL tree with the two operations that best-fit packing needs. ``None`` is the empty tree."""

from __future__ import annotations

from typing import NamedTuple


class Tree(NamedTuple):
    left: Tree | None
    key: tuple
    right: Tree | None
    height: int


def insert(tree: Tree | None, key: tuple) -> Tree:
    """Return a new tree with ``key`` inserted."""
    if tree is None:
        return Tree(None, key, None, 1)
    if key < tree.key:
        return _rebalance(insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, insert(tree.right, key))


def pop_ceiling(
    tree: Tree | None, lower_bound: tuple
) -> tuple[tuple | None, Tree | None]:
    """Return the smallest key >= ``lower_bound`` (or ``None``) and the tree with that key removed."""
    if tree is None:
        return None, None
    if tree.key < lower_bound:
        ceiling, right = pop_ceiling(tree.right, lower_bound)
        return ceiling, _rebalance(tree.left, tree.key, right) if ceiling else tree
    ceiling, left = pop_ceiling(tree.left, lower_bound)
    if ceiling:
        return ceiling, _rebalance(left, tree.key, tree.right)
    successor, right = pop_ceiling(tree.right, lower_bound)
    return tree.key, _rebalance(left, successor, right) if successor else left


def _height(tree: Tree | None) -> int:
    return tree.height if tree else 0


def _node(left: Tree | None, key: tuple, right: Tree | None) -> Tree:
    return Tree(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: Tree | None, key: tuple, right: Tree | None) -> Tree:
    """Join two subtrees whose heights differ by at most two, with a single or double rotation if unbalanced."""
    balance_factor = _height(left) - _height(right)
    if balance_factor > 1:
        outer, child_key, inner, _ = left
        if _height(outer) >= _height(inner):
            return _node(outer, child_key, _node(inner, key, right))
        return _node(
            _node(outer, child_key, inner.left),
            inner.key,
            _node(inner.right, key, right),
        )
    if balance_factor < -1:
        inner, child_key, outer, _ = right
        if _height(outer) >= _height(inner):
            return _node(_node(left, key, inner), child_key, outer)
        return _node(
            _node(left, key, inner.left),
            inner.key,
            _node(inner.right, child_key, outer),
        )
    return _node(left, key, right)
