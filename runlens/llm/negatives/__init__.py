"""Exact hard negative mining for contrastive training, using L2AP-style threshold joins.

A *window* is a top-k query for rows whose inner product with an anchor falls in a score range. A threshold join
searches the upper part of each range (``join``), and thresholds are then lowered for windows that need more hits.
Within a task, an inverted index omits each vector's suffix whose norm is too small to reach any threshold on its own,
and the suffix norms are used to prune candidates before exact scoring (``index``). This follows
Anastasiu and Karypis, "L2AP: Fast cosine similarity search with prefix L-2 norm bounds", 2014. The entry point is in
``mining``.
"""
