"""Graph algorithms on wallet transfers: connected components, reachability and PageRank.

Every iteration ends in a reliable checkpoint, which truncates the lineage and limits the cost of
a lost executor to one iteration. All joins go through :mod:`whalewake.operators.joins`, which
handles skew by spreading the edges of high-degree wallets, such as exchanges, over many tasks.
"""
