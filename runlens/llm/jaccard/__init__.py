"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees.

Shingles are hashed into buckets, and each document is represented by its vector of bucket counts. The overlap of two
documents is at most the sum of their element-wise minima, so an R-tree over the vectors can prune whole bounding boxes
of documents at once (``rtree``). Only the remaining candidate pairs are verified shingle by shingle (``tiles``).

A corpus does not fit in one tree, and arbitrary partitioning would require comparing every pair of partitions.
Documents are therefore first assigned to blocks so that every similar pair shares a block (``blocks``), and oversized
blocks are split further (``splitting``). The operators are in ``join``.
"""
