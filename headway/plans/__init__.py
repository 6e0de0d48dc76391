"""Jobs over a data folder: each reads the tables it needs, runs the operators
and returns a DataFrame; jobs that store tables write them under the session's
shared checkpoint folder."""
