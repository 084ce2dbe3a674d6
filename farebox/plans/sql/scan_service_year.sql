-- Yellow rows of the YellowTaxi/2015 folder.
SELECT * FROM yellow_trips WHERE split_part(source_file, '/', 1) = 'YellowTaxi' AND split_part(source_file, '/', 2) = '2015'
