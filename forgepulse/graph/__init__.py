"""Graph algorithms for the user-repository contribution network and the fork tree.

Iterations checkpoint their state to the shared scratch directory, which truncates lineage and
limits recomputation after executor loss. All joins handle skew from high-degree nodes.
"""
