"""Pure DataFrame-to-DataFrame operators over a :class:`railspark.db.RailDB`."""
