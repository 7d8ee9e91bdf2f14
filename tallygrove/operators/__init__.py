"""DataFrame-to-DataFrame operators.

Most accept ``by``, the grouping columns. NULL keys form their own group, and without ``by``
the whole table is one group. Invalid arguments raise ``ValueError`` immediately, while a
statistic that is undefined for a group is NULL, so a single group cannot fail a job. Column
names that start with an underscore are reserved for internal use.
"""
