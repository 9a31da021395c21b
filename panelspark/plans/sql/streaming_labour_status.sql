-- uses: labour_panel
SELECT * FROM labour_panel
