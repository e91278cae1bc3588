"""callweave: call-record and property-graph analytics on Spark DataFrames.

The package turns raw call records into graphs and computes degrees,
neighbourhood aggregates, triangles, connected components and PageRank;
flattens and reconciles nested carrier reports; and moves data between file
trees, document collections, databases and message topics.

Everything is expressed with the DataFrame API so Catalyst plans the work and
Tungsten runs it; iterative algorithms are driver loops over DataFrames whose
lineage is cut with reliable checkpoints.
"""

from callweave.operators.graph import Graph

__all__ = ["Graph"]
