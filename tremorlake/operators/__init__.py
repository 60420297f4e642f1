"""DataFrame-to-DataFrame operators.  Column names, prefixes and
separators are parameters, so each works on any table of the right
shape; the defaults fit the event feed."""
