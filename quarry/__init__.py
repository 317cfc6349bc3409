"""quarry: Spark jobs over click logs, stored files, a versioned dimension, price bars, topics,
a digit classifier and a photo store.

Layers: :mod:`quarry.functions` (Column expressions), :mod:`quarry.sources`
(readers and writers), :mod:`quarry.operators` (DataFrame to DataFrame),
:mod:`quarry.streaming` (stateful and checkpointed streams), :mod:`quarry.plans`
(one function per query over a folder of tables) and :mod:`quarry.cli`.
"""
