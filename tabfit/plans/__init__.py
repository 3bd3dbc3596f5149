"""End-to-end jobs.  Each public job takes (spark, data_dir, ...parameters)
and returns a DataFrame; jobs that keep tables write them under the
session's shared folder (see ``tabfit.session.shared_dir``)."""
