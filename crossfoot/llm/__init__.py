"""Operators that turn raw text into training data for language models.

=================== ==========================================================================
``quality_rules``   Filter low-quality text with heuristics, most cost-effective rule first
``perplexity``      Filter by perplexity under a ``kneser_ney`` model of a reference corpus
``minhash``         Cluster near-duplicate documents
``repeats``         Deduplicate passages across the corpus, keeping the first occurrence
``decontamination`` Remove passages that overlap benchmark items
``pii``             Detect and redact personal data
``chat``            Convert reply trees into formatted conversations with a loss mask
``mixing``          Upsample and downsample documents to match each source's target weight
``packing``         Pack document chunks into training sequences across the whole corpus
``token_matrices``  Write packed token IDs in a trainer-ready format
``warc``            Write and read web archives
``merkle``          Compute a dataset's Merkle root and inclusion proofs for its rows
=================== ==========================================================================

``conversation_repair`` fixes role ordering before ``chat`` formats conversations. ``queries``
applies each operator to a folder of tables. Nothing else in the library depends on this package.
"""
