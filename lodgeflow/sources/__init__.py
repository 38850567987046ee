"""Input tables, the snapshot store, CSV and landing-folder readers, and the layered warehouse."""
