"""Text corpus preparation for language-model training: extract, filter, deduplicate, pack and shard.

Nothing else in the library imports this subpackage. :mod:`railshed.llm.jobs` applies each
operator to a directory of tables.
"""
