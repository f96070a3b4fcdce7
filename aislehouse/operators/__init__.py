"""DataFrame -> DataFrame operators of the bronze and silver layers.

``bronze``   typing of landed records, quarantine of bad ones, envelope lift
``silver``   cleaning, flattening, first/last version selection
``merge``    insert-unseen, partial update and change-feed application
``quality``  data-quality rule counts
"""
