"""Jobs that publish readings and stream them into the stores."""
