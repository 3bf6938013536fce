-- uses: load_moves
FROM load_moves
