"""quarry: batch passage retrieval and ranking evaluation on Spark.

Every public function takes and returns Spark DataFrames.  The work is
expressed with the DataFrame API so Catalyst plans it: an inverted index
is an ordinary set of Parquet tables, BM25 is a join plus an aggregation,
RM3 is a second join over the same postings, and the evaluation measures
are joins and aggregations over runs and relevance judgments.
"""

from quarry.config import Analyzer, Bm25Params, Rm3Params

__all__ = ["Analyzer", "Bm25Params", "Rm3Params"]
