"""Operators that turn a text corpus into language-model training data.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out); ``queries`` applies them to the tables of a folder.  Nothing
else in the library imports this package.

* ``license_scan``        -- licence notices in texts, with bounded edits
* ``quality_rules``       -- short-circuit cascade of text quality rules
* ``warc``                -- WARC archives: writer and splittable reader
* ``importance_sampling`` -- documents resampled towards a target corpus
* ``language_id``         -- byte-level recurrent language identification
* ``near_duplicates``     -- groups of near-identical documents
* ``decontamination``     -- test items that occur inside documents
* ``surrogates``          -- personal data replaced by keyed surrogates
* ``toxicity``            -- sparse toxicity scorer
* ``bpe``                 -- byte-level BPE encoding and decoding
* ``filter_audit``        -- what filters remove, in every order of them
* ``prefix_trie``         -- conversations merged by their common beginnings
* ``packing``             -- documents packed into training windows
"""
