"""Algorithms on the match graph.

A node is a record key formatted as ``system:id``. Links are stored as link groups rather than
pairs: a row ``(link_group, rule_rank, source_system, node)`` links the node to every node from
another system in that group. An email shared by a million records therefore takes a million rows,
not hundreds of billions. ``rule_rank`` is the index of the group's rule in ``MATCH_RULES``.
"""
