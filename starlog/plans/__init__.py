"""Named jobs composing the operators over a folder of rating tables."""
