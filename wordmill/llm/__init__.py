"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns Spark DataFrames:

* ``language``      -- language identification by compressed size;
* ``simhash``       -- near-duplicate groups of SimHash fingerprints;
* ``resampling``    -- importance resampling towards good-quality text;
* ``passages``      -- removal of passages repeated from earlier documents;
* ``metric_tree``   -- exact top-k inner-product search in an M-tree;
* ``html_text``     -- main text of web pages;
* ``contamination`` -- benchmark items that occur in documents;
* ``mixing``        -- sampling to target shares per source, language and topic;
* ``toxicity``      -- toxic text by class-conditional language models;
* ``secrets``       -- credentials and random strings in text;
* ``token_files``   -- token ids in compact binary files;
* ``collocations``  -- phrases whose words belong together;
* ``periodic``      -- stretches of text that repeat themselves.

``jobs`` applies each of them to a folder of tables.
"""
