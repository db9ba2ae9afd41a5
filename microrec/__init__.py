"""microrec: a Spark-native recommendation and analytics engine for microblog data.

The package turns raw post text, LIBSVM term counts, stored topic mixtures, reader
seed lists and follow-graph lines into DataFrames, and answers the questions a
microblog recommender asks of them: what a post is about (LDA topics), which
posts a reader should see next (cosine similarity to an interest profile), who
matters in the network (PageRank) and who belongs together (label propagation).

Every operator is a function from DataFrames to DataFrames built on the public
DataFrame, SQL, MLlib and Structured Streaming APIs.
"""

__version__ = "0.1.0"
