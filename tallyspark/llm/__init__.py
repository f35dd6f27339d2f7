"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames:

* ``packing``           -- pack token sequences into training sequences.
* ``near_duplicates``   -- group documents whose word shingles largely agree.
* ``perplexity``        -- n-gram language model and quality filter.
* ``sharding``          -- shuffled, stable shards.
* ``url_rules``         -- allow and block pages by their address.
* ``quality_rules``     -- cascade of text quality rules.
* ``vector_duplicates`` -- group embeddings that point the same way.
* ``mixing``            -- choose documents so that sources meet target weights.
* ``page_text``         -- main text of web pages.
* ``language``          -- language of web pages.
* ``filter_audit``      -- what each text filter removes, in every order of them.
* ``toxicity``          -- toxic documents, also in disguised spelling.
* ``infilling``         -- documents cut in three for learning to fill gaps.

``queries`` applies them to the tables of a data folder.
"""
