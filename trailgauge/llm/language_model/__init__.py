"""Score documents with an unpruned n-gram language model stored as memory-mapped Elias-Fano tries.

``model`` contains the Spark jobs, ``vocabulary`` maps words to ids, ``shards`` partitions the n-grams, and ``trie`` and
``elias_fano`` define the storage format of a shard (based on Pibiri and Venturini 2017).
"""
